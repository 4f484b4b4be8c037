"""Exact duplicates, told by an index of digests that outlives the run.

The index holds one entry for each different text seen so far: its digest,
the id of the row that stays, and the batch it came with.  Its files are
bucketed and sorted by digest, so meeting it with a new batch is a merge join
that moves the batch's digests only, never the index.  What the index does not
know yet is appended.

Within a batch copies are reduced before they are shuffled, and rows get their
outcome by a plain join, so a text that makes up a third of all rows is split
over tasks.
"""

from __future__ import annotations

import hashlib
import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.sources import files
from cinestat.sources.staging import stage

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; a null text is empty."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.unhex(F.sha2(F.encode(plain, "UTF-8"), 256))


class DigestIndex:
    """The index stored under ``path``, a folder that every executor reaches.

    ``buckets`` counts for a new index only; give about one for each 100
    million texts it will hold.  ``id_type`` is the type of the rows' ids.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS, id_type: str = "bigint"):
        known = [name for name in files.child_names(spark, path) if name.startswith("buckets-")]
        folder = known[0] if known else f"buckets-{buckets}"
        self.spark, self.buckets = spark, int(folder.removeprefix("buckets-"))
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:24]
        location = os.path.join(path, folder).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id {id_type}, batch string) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def entries(self) -> DataFrame:
        """``digest``, ``keep_id`` and ``batch`` of each text known."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``(id, keep_id, group_size, kept, digest)`` for each row of ``docs``,
        whose new texts enter the index.

        Of a text new to the index the row with the largest id stays, null
        ids last, and one of them where that row is repeated.  A text that an
        earlier batch brought is not kept again; ``keep_id`` names the row
        that stayed then.  ``group_size`` counts the batch's own rows.  A
        batch whose run broke off can be added again under the same name.
        """
        rows = stage(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
                     .withColumn("row", F.monotonically_increasing_id()), "digests")
        groups = stage(rows.groupBy("digest").agg(F.max(F.struct(F.col("id").isNotNull().alias("named"), "id", "row")).alias("last"),
                                                  F.count("*").alias("group_size"))
                       .select("digest", "last.id", "last.row", "group_size"), "digest-groups")
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("id").alias("keep_id"), F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))
        found = stage(groups.join(self.entries().hint("merge"), "digest")
                      .select("digest", "keep_id", "group_size", F.when(F.col("batch") == batch, F.col("row")).alias("kept_row")),
                      "digest-outcome")
        return (rows.join(found, "digest")
                .select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"), "digest"))
