"""Live league tables: match deliveries arrive as a stream, corrections included.

The state store keeps the latest delivery of each match, whatever order they
arrive in.  Every micro-batch writes the matches that it changed under its
batch id, so a replayed batch rewrites the same files.  The league table is
an aggregation over each match's last change: a correction takes back the
earlier score, and repeats change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import schemas
from matchframe.operators.standings import league_table
from matchframe.session import as_instants, use_utc
from matchframe.streaming.landing import landed

MATCH = ("league", "season", "date", "home_team", "away_team", "home_goals", "away_goals", "home_xg", "away_xg")


class LeagueTableStream:
    """Paths of one stream: landed match files, changed matches and progress."""

    def __init__(self, landing: str, out: str):
        self.landing = landing
        self.changes = os.path.join(out, "changes")
        self.progress = os.path.join(out, "_checkpoints")

    def run(self, spark: SparkSession, files_per_trigger: int | None = None, available_now: bool = True):
        """Process landed files; with ``available_now`` the query stops when none is left."""
        use_utc(spark)
        deliveries = landed(spark, schemas.MATCH_RESULTS, self.landing, files_per_trigger)
        latest = deliveries.groupBy("match_id").agg(F.max_by(F.struct(*MATCH), "loaded_at").alias("m"),
                                                    F.max("loaded_at").alias("loaded_at"))
        changes = self.changes

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))

        trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
        return (latest.writeStream.outputMode("update").option("checkpointLocation", self.progress)
                .foreachBatch(write).trigger(**trigger).start())

    def table(self, spark: SparkSession) -> DataFrame:
        """The league tables after all batches so far."""
        changes = as_instants(spark.read.parquet(self.changes))
        return league_table(changes.groupBy("match_id").agg(F.max_by("m", "batch_id").alias("m")).select("match_id", "m.*"))
