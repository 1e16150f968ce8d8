"""Corpus jobs: each applies one operator to the stored tables and returns its digest."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import decode_ids, encode_texts
from tessera.llm.centroids import cluster_vectors, with_inertia
from tessera.llm.collocations import collocations
from tessera.llm.embeddings import similar_embeddings
from tessera.llm.fingerprints import compare_neighbours
from tessera.llm.language import learn_languages, predict_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.page_text import main_text
from tessera.llm.passages import joined_words, remove_repeated_passages
from tessera.llm.quality import checkpointed_features, learn_quality, score_quality
from tessera.llm.token_records import read_token_records, write_token_records
from tessera.session import new_run_dir

#: The id written after every document's ids in binary token files.
END_ID = 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_hash(text: Column) -> Column:
    return F.sha2(text, 256)


def held_out() -> Column:
    """A third of the documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, the words removed because an earlier document has the passage, and a hash of the rest."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", text_hash(joined_words(F.col("kept_text"))).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes from it."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of byte-level BPE tokens, and hashes of the ids and of the text they decode to."""
    file = tokenizer("byte_bpe_50k.json")
    encoded = encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), file).drop("text")
    decoded = decode_ids(encoded, file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          text_hash(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          text_hash(F.col("decoded")).alias("decoded_sha256"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as binary token records and returns, as read back, each one's place, size and checksum."""
    index = write_token_records(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"),
                                new_run_dir(spark, "token_records"), END_ID)
    return read_token_records(index).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                            F.crc32("ids").alias("ids_crc32"))


def neighbour_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its fingerprint, that of an edited form, and its likeness to that form and to the next document."""
    return compare_neighbours(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its class of near duplicates and how many other documents are similar to it."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its predicted language, learned from the labels of two thirds of the documents."""
    documents = table(spark, tables_dir, "documents")
    network = learn_languages(documents.where(~held_out()))
    return predict_languages(documents.select("doc_id", "text"), network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector its links to near duplicates of the same label, their component, and whether it is the one to keep."""
    linked = similar_embeddings(table(spark, tables_dir, "embeddings"))
    return linked.select("vec_id", "n_links", F.col("class_id").alias("component_id"), (F.col("vec_id") == F.col("class_id")).alias("kept"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the probability that it is of good quality, learned from the labels of two thirds of the documents."""
    described = checkpointed_features(table(spark, tables_dir, "documents").select("doc_id", "text"))
    model = learn_quality(described.where(~held_out()), table(spark, tables_dir, "labels"))
    return score_quality(described, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector its cluster of 40, its squared distance in whole numbers, and the sums and centroid behind them."""
    clustered, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    hashes = [F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids.tolist()]
    return with_inertia(clustered).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                          (F.array(*hashes)[F.col("cluster")] if hashes else F.lit("")).alias("centroid_sha256"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page the text of its article, and the number of lines outside it that the page at the nearest URL has, too."""
    texts = main_text(table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language the 2,000 phrases whose words occur together the most, with the counts behind their scores."""
    return collocations(table(spark, tables_dir, "documents"))
