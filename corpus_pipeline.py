"""Turns raw documents into token sequences for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a table that is written as
Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_texts
from tessera.llm.jobs import table, tokenizer
from tessera.llm.language import UNDETERMINED, has_letter, learn_languages, predict_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import without_near_duplicates
from tessera.llm.passages import remove_repeated_passages
from tessera.session import new_run_dir, write_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in which no language can be told: null ones and those without a letter.

    A missing ``lang`` is predicted; it stays null if no text has a label to learn from.
    """
    predicted = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return (predict_languages(docs, learn_languages(docs)).where(has_letter(F.col("text")))
            .withColumn("lang", F.coalesce("lang", predicted)).select(*COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    return without_near_duplicates(docs).select(*COLUMNS)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; drops a text of which nothing is left."""
    kept = remove_repeated_passages(docs, carry=("lang", "source")).where("n_words > n_removed")
    return kept.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target weights; a document taken twice has two rows."""
    return mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies")))).select(*COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text."""
    encoded = encode_texts(docs.select("doc_id", "source", "text"), tokenizer("byte_bpe_50k.json"))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("source mix", mixed_by_source),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result stays in the run's folder."""
    docs, folder = table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/stage-{k}")
    return docs
