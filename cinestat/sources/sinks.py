"""Parquet and CSV sinks.  Failed writes raise; nothing is skipped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.operators.export import preview_rows
from cinestat.sources.staging import stage


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    Nesting, list order, empty lists and NaN are kept as they are.
    """
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV file with a header, replacing what was there.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; blanks at either end are kept; null is an empty field and '' is
    written as "".  Only call this on a bounded result: it goes through one
    task.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def write_preview(df: DataFrame, path: str, n: int = 100, key: str = "id") -> DataFrame:
    """Write the ``n`` rows of ``df`` with the smallest ``key``, arrays
    flattened, as one CSV file with a header; return those rows.

    They are kept in a small table of their own, so ``df`` is computed once.
    """
    rows = stage(preview_rows(df, n, key), "preview")
    write_csv_file(rows, path)
    return rows
