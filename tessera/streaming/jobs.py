"""Structured Streaming jobs that keep derived tables up to date as rows arrive.

* ``dedupe_records_stream`` appends the first copy of every record to a clean table.
  The keys seen so far are the stream's state.  No watermark removes any of them, as a
  late row would then be lost or counted twice; so the state grows with the number of
  distinct keys, and a long-running stream should keep it in RocksDB
  (``spark.sql.streaming.stateStore.providerClass``).
* ``site_quality_stream`` counts distinct records per site and visit month.  A late row
  updates its month, whenever it comes.
* ``score_intake_stream`` scores arriving rows with a fixed model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import nan_to_null

def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def dedupe_records_stream(records: DataFrame, key: str, output_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append one row per distinct ``key`` to a parquet table, however late a row arrives."""
    deduped = records.dropDuplicates([key])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    return _trigger(writer, available_now).start()


def visit_month(ts: Column) -> Column:
    """First day (UTC) of the month of a timestamp."""
    return F.to_date(F.date_trunc("month", F.to_utc_timestamp(ts, F.current_timezone())))


def site_quality_stream(records: DataFrame, features: list[str], zero_coded: list[str], output_path: str,
                        checkpoint_path: str, key: str = "record_id", available_now: bool = True) -> StreamingQuery:
    """Per (dataset, visit month): distinct records, positives and missing-value counts."""
    deduped = records.dropDuplicates([key])
    dtypes = dict(deduped.dtypes)

    def missing(c: str) -> Column:
        x = nan_to_null(F.col(c)) if dtypes[c] == "double" else F.col(c)
        miss = x.isNull()
        if c in zero_coded:
            miss = miss | (x == 0)
        return miss
    any_missing = F.lit(False)
    for c in features:
        any_missing = any_missing | missing(c)
    agg = deduped.groupBy("dataset", visit_month(F.col("recorded_at")).alias("visit_month")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("num") > 0).alias("n_positive"),
        F.sum(missing("chol").cast("long")).alias("n_missing_chol"),
        F.sum(missing("thal").cast("long")).alias("n_missing_thal"),
        F.sum(any_missing.cast("long")).alias("n_missing_any"))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output_path)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(append_updates))
    return _trigger(writer, available_now).start()


def read_latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest appended row of every key of an update-mode result."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def score_intake_stream(intake: DataFrame, scorer, key: str, output_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append (key, proba, prediction) for every arriving intake row."""
    scored = scorer.transform(intake, key)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    return _trigger(writer, available_now).start()
