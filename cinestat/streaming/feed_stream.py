"""Streaming the JSON feed into the catalogue.

The feed is read with Structured Streaming's file source, so each
micro-batch holds the deliveries that landed since the last one and the
checkpoint records which were processed.  Two sinks are offered:

* an append-only raw table of parsed records (Spark's file sink, which
  commits each batch exactly once through its own log), and
* a catalogue sink (``foreachBatch``) that sets quarantined deliveries
  aside, keeps running group totals and upserts the newest version of each
  film into the catalogue state of ``cinestat.operators.upsert``.

Every step of the catalogue sink can be replayed after a failure: quarantined
rows, totals and versions are written per batch id, replacing a partial
earlier attempt and nothing else, and the change of each group's totals is
derived from the versions of earlier batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinestat.operators import upsert
from cinestat.schema import FEED_SCHEMA
from cinestat.sources import files, sinks
from cinestat.sources.json_records import parse_records, parse_with_reason
from cinestat.sources.staging import staged
from cinestat.streaming.totals import GroupTotals, add_up, contributions

BATCH_PREFIX = "batch_id="


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed deliveries landing under ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(files.stream_source_path(spark, path))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_raw(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None) -> None:
    """Process every delivery under ``source`` not yet processed, appending
    its parsed record to ``table``.  Stops when caught up; the next call
    resumes from ``checkpoint``."""
    parsed = parse_records(feed_stream(spark, source, max_files_per_trigger))
    _run(parsed.writeStream.format("parquet").option("path", table), checkpoint)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_PREFIX}{batch_id}")


def _complete_batches(spark: SparkSession, root: str) -> list[int]:
    ids = []
    for name in files.child_names(spark, root):
        if name.startswith(BATCH_PREFIX) and files.is_complete(spark, os.path.join(root, name)):
            ids.append(int(name[len(BATCH_PREFIX) :]))
    return sorted(ids)


class CatalogSink:
    """``foreachBatch`` sink that upserts feed versions into the catalogue.

    Under ``root``: ``state`` (versions per batch),
    ``quarantine`` (unusable deliveries per batch) and, per group totals
    spec, ``deltas/<name>`` and ``totals/<name>`` (per batch).
    """

    def __init__(self, root: str, totals: Sequence[GroupTotals] = ()):
        self.root = root
        self.totals = tuple(totals)
        self.state = os.path.join(root, "state")
        self.quarantine = os.path.join(root, "quarantine")

    def _deltas(self, spec: GroupTotals) -> str:
        return os.path.join(self.root, "deltas", spec.name)

    def _snapshots(self, spec: GroupTotals) -> str:
        return os.path.join(self.root, "totals", spec.name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_with_reason(batch).persist()
        try:
            rejected = parsed.where(F.col("reason").isNotNull()).select("feed_offset", "film_id", "fetched_at", "reason")
            sinks.write_table(rejected, _batch_path(self.quarantine, batch_id))
            delivered = upsert.versions(parsed.where(F.col("reason").isNull()), upsert.FEED)
            with staged(upsert.newest_per_id(delivered), "feed-updates") as updates:
                self._apply(spark, batch_id, updates)
        finally:
            parsed.unpersist()

    def _apply(self, spark: SparkSession, batch_id: int, updates: DataFrame) -> None:
        for spec in self.totals:
            self._write_deltas(spark, spec, batch_id, updates)
        upsert.merge_versions(spark, self.state, updates, number=batch_id)
        for spec in self.totals:
            self._write_totals(spark, spec, batch_id, updates)

    def _delta_schema(self, spec: GroupTotals, updates: DataFrame) -> StructType:
        return add_up(contributions(updates, spec, 1), spec, drop_empty=False).schema

    def _write_deltas(self, spark, spec, batch_id, updates) -> None:
        current = upsert.read_state(spark, self.state, before=batch_id).join(updates.select("id"), "id", "left_semi")
        changed = upsert.changed_versions(current, updates)
        changed_new = changed.select(*updates.columns)
        changed_old = changed.where(F.col("old_id").isNotNull()).select(
            *[F.col(f"old_{c}").alias(c) for c in updates.columns]
        )
        rows = contributions(changed_old.where(F.col("valid")), spec, -1).unionByName(
            contributions(changed_new.where(F.col("valid")), spec, 1)
        )
        sinks.write_table(add_up(rows, spec, drop_empty=False), _batch_path(self._deltas(spec), batch_id))

    def _write_totals(self, spark, spec, batch_id, updates) -> None:
        schema = self._delta_schema(spec, updates)
        parts = spark.read.schema(schema).parquet(_batch_path(self._deltas(spec), batch_id))
        previous = self._previous_snapshot(spark, spec, batch_id)
        if previous is not None:
            parts = spark.read.schema(schema).parquet(previous).unionByName(parts)
        sinks.write_table(add_up(parts, spec, drop_empty=True), _batch_path(self._snapshots(spec), batch_id))

    def _previous_snapshot(self, spark: SparkSession, spec: GroupTotals, batch_id: int) -> str | None:
        """The latest complete totals snapshot before ``batch_id``.

        Executed micro-batches have consecutive ids, so this is normally the
        first folder probed; no listing grows with the stream's age.
        """
        for earlier in range(batch_id - 1, -1, -1):
            path = _batch_path(self._snapshots(spec), earlier)
            if files.is_complete(spark, path):
                return path
        return None

    def catalog(self, spark: SparkSession) -> DataFrame:
        """The catalogue as of the last processed batch."""
        if not upsert.state_parts(spark, self.state):
            return None
        return upsert.catalog_of(upsert.read_state(spark, self.state))

    def current_totals(self, spark: SparkSession, spec: GroupTotals) -> DataFrame | None:
        """The totals of ``spec`` as of the last processed batch."""
        done = _complete_batches(spark, self._snapshots(spec))
        if not done:
            return None
        return spark.read.parquet(_batch_path(self._snapshots(spec), done[-1]))

    def quarantined(self, spark: SparkSession) -> DataFrame | None:
        if not files.child_names(spark, self.quarantine):
            return None
        return spark.read.parquet(self.quarantine).drop("batch_id")


def upsert_catalog(
    spark: SparkSession, source: str, sink: CatalogSink, checkpoint: str, max_files_per_trigger=None
) -> None:
    """Process every delivery under ``source`` not yet processed through
    ``sink``.  Stops when caught up; the next call resumes from
    ``checkpoint``."""
    _run(feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink), checkpoint)


def start_catalog_stream(
    spark: SparkSession,
    source: str,
    sink: CatalogSink,
    checkpoint: str,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Keep upserting deliveries as they land under ``source``, one
    micro-batch every ``processing_time``; returns the running query (stop it
    with ``query.stop()``; a restart resumes from ``checkpoint``)."""
    writer = feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=processing_time).start()
