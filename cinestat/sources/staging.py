"""Materialising an intermediate result as a table in the shared folder.

Writing a result once and reading it back cuts its lineage in one job,
where ``DataFrame.checkpoint()`` runs the plan twice (once to count, once
to write) unless it is cached first, and the read-back prunes columns.
Staged tables live under the session's shared folder, which every executor
can reach.  ``staged`` removes its table when its block ends; ``stage``
leaves it for a lazy result that still reads it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cinestat.session import shared_dir
from cinestat.sources import files


def stage_path(df: DataFrame, label: str) -> str:
    return os.path.join(shared_dir(df.sparkSession), "cinestat", "stage", f"{label}-{uuid.uuid4().hex}")


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new staging table and read back."""
    path = stage_path(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written once to a new staging table, read back for the body of
    the ``with`` block, then removed."""
    spark = df.sparkSession
    path = stage_path(df, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files.remove_own(spark, path)
