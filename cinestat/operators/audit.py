"""Audits of what cleaning and feed ingestion set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.quantile import lower_median
from cinestat.schema import RELEASED

# Why a landed record does not become a catalogue row, in the order the
# rules are checked.
NO_ID = "no_id"
SUPERSEDED = "superseded"
REPEAT = "repeat"
NO_TITLE = "no_title"
NOT_RELEASED = "not_released"


def rejected_records(raw: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """``id, fetched_at, reason`` for every landed record that cleaning drops.

    A record is 'no_id' without an id, 'superseded' when its id has a later
    fetch, 'repeat' for each extra copy of the fetch kept for its id, then
    'no_title' or 'not_released'.  Clean rows plus rejected rows equal the
    landed rows.

    Rows equal in id and fetch time are copies, so the work is done on one
    row per (id, fetched_at) with a copy count: two map-side-combined
    aggregations and one join of aggregated tables.  The rows of a reason are
    then produced in chunks of at most ``chunk_rows``, spread over tasks
    before they are expanded, so even a group of copies holding a third of
    all rows never builds a large array or fills one task (both the chunk
    list and a chunk stay near a million entries up to 10^12 copies).
    """
    fetches = raw.groupBy("id", "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("title").isNull().cast("int")).alias("untitled"),
        F.min((F.col("status") == F.lit(RELEASED)).cast("int")).alias("released"),
    )
    newest = fetches.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("fetched_at").alias("newest"))
    judged = fetches.join(newest, "id", "left")
    kept = F.col("fetched_at").eqNullSafe(F.col("newest"))
    last_copy = (
        F.when(F.col("untitled") == 1, F.lit(NO_TITLE))
        .when(F.coalesce(F.col("released"), F.lit(0)) == 0, F.lit(NOT_RELEASED))
    )
    # Each fetch gives at most two (reason, row count) pairs: every copy for
    # 'no_id' or 'superseded', or the extra copies as 'repeat' plus the kept
    # copy when a later rule drops it.
    main_reason = F.when(F.col("id").isNull(), F.lit(NO_ID)).when(~kept, F.lit(SUPERSEDED)).otherwise(F.lit(REPEAT))
    kept_here = F.col("id").isNotNull() & kept
    main = F.struct(
        main_reason.alias("reason"),
        F.when(kept_here, F.col("copies") - 1).otherwise(F.col("copies")).alias("n"),
    )
    extra = F.struct(
        last_copy.alias("reason"),
        F.when(kept_here & last_copy.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("n"),
    )
    counts = judged.select("id", "fetched_at", F.inline(F.array(main, extra))).where(F.col("n") > 0)
    chunks = counts.select(
        "id",
        "fetched_at",
        "reason",
        "n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / F.lit(chunk_rows)) - 1)).alias("_chunk"),
    ).repartition("id", "fetched_at", "_chunk")
    size = F.least(F.lit(chunk_rows).cast("long"), F.col("n") - F.col("_chunk") * F.lit(chunk_rows))
    return chunks.select("id", "fetched_at", F.explode(F.array_repeat(F.col("reason"), size.cast("int"))).alias("reason"))


def late_versions(versions: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Deliveries that arrived after an earlier delivery (smaller
    ``feed_offset``) of the same id carrying a strictly later fetch.

    Returns ``feed_offset, id, fetched_at, newer_fetched_at``, the latter the
    latest fetch among the earlier deliveries.  The running maximum is a
    two-level scan so that a film with a large share of the deliveries is
    split: offsets are cut into chunks of ``chunk_rows``, each (id, chunk)
    runs its own window, and the maximum of the earlier chunks of the id is
    carried in from a table with one row per (id, chunk).  The deliveries
    are read and shuffled once; both levels come from that one partitioning.
    """
    rows = versions.select("feed_offset", "id", "fetched_at").withColumn(
        "_chunk", F.floor(F.col("feed_offset") / F.lit(chunk_rows))
    )
    chunk = Window.partitionBy("id", "_chunk")
    before = chunk.orderBy("feed_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumns(
        {"_local": F.max("fetched_at").over(before), "_chunk_max": F.max("fetched_at").over(chunk)}
    )
    earlier_chunks = Window.partitionBy("id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        local.groupBy("id", "_chunk")
        .agg(F.max("_chunk_max").alias("_chunk_max"))
        .select("id", "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carried"))
    )
    newer = F.greatest(F.col("_local"), F.col("_carried"))
    return (
        local.join(carried, ["id", "_chunk"])
        .select("feed_offset", "id", "fetched_at", newer.alias("newer_fetched_at"))
        .where(F.col("newer_fetched_at") > F.col("fetched_at"))
    )


def arrival_lag(feed: DataFrame) -> DataFrame:
    """Per UTC day of arrival: ``deliveries``, and the exact lower median and
    the maximum of the hours between fetch and arrival; by day.

    The median is the distributed exact lower median, so a day holding a
    large share of the deliveries is never sorted in one task.
    """
    # The UTC calendar day of the arrival instant, whatever the session's zone.
    utc_day = F.to_date(F.to_utc_timestamp(F.col("received_at"), F.current_timezone()))
    lags = feed.select(
        utc_day.alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )
    stats = lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("lag_hours").alias("max_lag_hours")
    )
    medians = lower_median(lags, "day", "lag_hours").withColumnRenamed("median", "median_lag_hours")
    return (
        stats.join(medians, "day", "left")
        .select("day", "deliveries", "median_lag_hours", "max_lag_hours")
        .orderBy("day")
    )
