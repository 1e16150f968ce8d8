"""Incremental (Structured Streaming) versions of ingestion and scoring jobs.

Every job takes a streaming DataFrame, writes with a checkpoint folder and can be
stopped and restarted: Spark's checkpoint and the sinks' commit logs ensure a
restart neither loses nor repeats a row of the written result.
"""

from tessera.streaming.jobs import (
    dedupe_records_stream,
    read_latest_updates,
    score_intake_stream,
    site_quality_stream,
)

__all__ = ["dedupe_records_stream", "read_latest_updates", "score_intake_stream", "site_quality_stream"]
