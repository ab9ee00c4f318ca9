"""Structured Streaming ingestion of feed payloads into a fixture-state table.

Payload files arrive in a landing folder.  The stream parses each payload's
envelope, sends invalid or error payloads to a rejects table, flattens good
``fixtures`` payloads into one row per fixture element, and keeps, per
fixture id, the element of the payload with the latest ``fetched_at``
(ties: larger ``payload_id``, then later position).

The latest state per fixture lives in the streaming state store, keyed by
fixture id, so it is bounded by the number of fixtures rather than by the
number of deliveries.  In update mode every micro-batch emits only the
fixtures it changed; ``foreachBatch`` writes them under the batch id with
overwrite, so a replayed batch rewrites the same files.  The table is the
latest row per fixture over those updates.  Both queries keep their progress
in checkpoint folders, so a stop and restart neither loses nor repeats
rows, and replaying payloads cannot change a fixture's winner.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import schemas
from matchframe.functions import parsing
from matchframe.session import as_instants, use_utc
from matchframe.sources import aliases as alias_ops
from matchframe.sources import feed
from matchframe.streaming.landing import landed

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STATE_COLUMNS = ("date", "home_team", "away_team", "home_goals", "away_goals", "status",
                 "venue", "round", "fetched_at")
OUTPUT_COLUMNS = ("fixture_id",) + STATE_COLUMNS


def fixture_elements(payloads: DataFrame) -> DataFrame:
    """Good fixtures payloads -> one row per element (feed spellings)."""
    e = F.col("e")
    rows = feed.elements(payloads, "fixtures", feed.FIXTURE)
    return rows.select(
        e["fixture"]["id"].alias("fixture_id"),
        parsing.kickoff_utc(e["fixture"]["date"]).alias("date"),
        alias_ops.strip(e["teams"]["home"]["name"]).alias("home_team"),
        alias_ops.strip(e["teams"]["away"]["name"]).alias("away_team"),
        e["goals"]["home"].alias("home_goals"),
        e["goals"]["away"].alias("away_goals"),
        F.coalesce(e["fixture"]["status"]["short"], F.lit("")).alias("status"),
        F.coalesce(e["fixture"]["venue"]["name"], F.lit("")).alias("venue"),
        F.coalesce(e["league"]["round"], F.lit("")).alias("round"),
        "fetched_at", "payload_id", "position",
    ).filter(F.col("fixture_id").isNotNull())


def latest_state(elements: DataFrame) -> DataFrame:
    """Per fixture id, the element of the latest delivery."""
    order = F.struct("fetched_at", "payload_id", "position")
    return (elements.groupBy("fixture_id")
            .agg(F.max_by(F.struct(*STATE_COLUMNS), order).alias("s"))
            .select("fixture_id", "s.*"))


class FeedStream:
    """Paths of one streaming ingestion: landing input, table and checkpoints."""

    def __init__(self, landing: str, out: str):
        self.landing = landing
        self.out = out
        self.updates = os.path.join(out, "fixture_updates")
        self.rejects = os.path.join(out, "rejects")
        self.state_checkpoint = os.path.join(out, "_checkpoints", "fixtures")
        self.rejects_checkpoint = os.path.join(out, "_checkpoints", "rejects")

    def run(self, spark: SparkSession, files_per_trigger: int | None = None, available_now: bool = True):
        """Process the landed payloads; with ``available_now`` stop when done.

        The state store keeps one entry per fixture; unless the session names
        a provider, it is RocksDB-backed so that large state lives on local
        disk instead of the executor heap.
        """
        if not spark.conf.get(_STATE_PROVIDER, None):
            spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
        use_utc(spark)
        payloads = landed(spark, schemas.FEED_PAYLOADS, self.landing, files_per_trigger)
        state = latest_state(fixture_elements(payloads))
        updates_path = self.updates

        def write_updates(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite")
             .parquet(os.path.join(updates_path, f"batch_id={batch_id}")))

        trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
        fixtures_query = (state.writeStream.outputMode("update")
                          .option("checkpointLocation", self.state_checkpoint)
                          .foreachBatch(write_updates).trigger(**trigger).start())
        rejects_query = (feed.rejects(payloads).writeStream.format("parquet")
                         .option("path", self.rejects)
                         .option("checkpointLocation", self.rejects_checkpoint)
                         .trigger(**trigger).start())
        return fixtures_query, rejects_query

    def table(self, spark: SparkSession) -> DataFrame:
        """The upserted table: latest update per fixture id."""
        # A fixture's state only moves forward, so its latest batch holds it.
        updates = as_instants(spark.read.parquet(self.updates))
        return (updates.groupBy("fixture_id")
                .agg(F.max_by(F.struct(*STATE_COLUMNS), "batch_id").alias("s"))
                .select("fixture_id", "s.*"))

    def rejected(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejects)


def run_to_completion(spark: SparkSession, stream: FeedStream, files_per_trigger: int | None = None) -> DataFrame:
    for query in stream.run(spark, files_per_trigger, available_now=True):
        query.awaitTermination()
    return stream.table(spark).select(*OUTPUT_COLUMNS)
