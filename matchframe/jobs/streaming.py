"""Streaming jobs over a folder of landed tables: each takes (spark, root)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchframe.session import work_path
from matchframe.streaming.feed_stream import FeedStream, run_to_completion
from matchframe.streaming.league_table import LeagueTableStream


def feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``feed_payloads`` into the latest-state-per-fixture table."""
    landing = os.path.join(root, "feed_payloads*.parquet")
    stream = FeedStream(landing, work_path(spark, "feed_stream", uuid.uuid4().hex))
    return run_to_completion(spark, stream)


def live_league_table(spark: SparkSession, root: str) -> DataFrame:
    """Every league's table after streaming all deliveries of ``match_results``."""
    stream = LeagueTableStream(os.path.join(root, "match_results*.parquet"),
                               work_path(spark, "league_table", uuid.uuid4().hex))
    stream.run(spark).awaitTermination()
    return stream.table(spark)
