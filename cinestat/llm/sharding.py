"""Weighted rendezvous hashing of stable keys over shards.

Every key draws one number per shard and goes to the shard with the best
weighted draw.  A draw depends only on the key and the shard, so adding a
shard moves only the keys that the new shard wins, all of them into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to.

    A shard's share of the keys is its share of all weights; a shard of
    weight 0 gets none.  A null key is a key like any other.  Equal draws,
    as good as impossible, go to the lower shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")

    def draw(shard: int, weight: float) -> Column:
        # The top 53 bits of a hash as a number strictly between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key.isNull(), key), 11)
        uniform = (bits.cast("double") + 0.5) * F.lit(2.0 ** -53)
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(-shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    best = F.array_max(F.array(*draws))
    return (-best["shard"]).cast("int")


def with_slots(rows: DataFrame, shard_col: str, key: Column, rows_per_group: int = 100_000) -> DataFrame:
    """``rows`` with ``slot``, numbering each shard's rows from 0 without gaps.

    Shards are numbered in groups of about ``rows_per_group`` rows by a hash
    of the key, each starting where the counts of the groups before it end,
    so no task ever sorts a whole shard.  The order follows the key, so a
    repeated run gives the same slots; rows of equal keys share their slots
    out in any order.
    """
    total = rows.count()
    groups = max(1, -(-total // rows_per_group))
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(groups)))
    before = Window.partitionBy(shard_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy(shard_col, "_group").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = Window.partitionBy(shard_col, "_group").orderBy(key)
    return (grouped.withColumn("_row", F.row_number().over(within) - 1)
            .join(starts, [shard_col, "_group"])
            .withColumn("slot", (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_group", "_row", "_start"))


def shard_documents(docs: DataFrame, weights: Sequence[float], grown: Sequence[float], *,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document lies, and where it would lie with shards ``grown``.

    Sizes are UTF-8 bytes plus eight for the id.  A null text has no bytes
    and the checksum of an empty one.  Only ids, sizes and checksums are
    shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(
        id_col,
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, weights).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
    )
    placed = with_slots(rows, "shard", key)
    return placed.select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
