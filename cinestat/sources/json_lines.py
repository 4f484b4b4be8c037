"""Film records as JSON Lines: text files with one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinestat.functions.json import one_object, parse_body, present
from cinestat.schema import LANDED_SCHEMA
from cinestat.sources.json_records import ID_ONLY

# UTC to the microsecond; NaN is written as NaN and null fields are left out.
WRITTEN = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}


def write_records(records: DataFrame, path: str) -> None:
    """Write each row as one line; ``read_records`` gives the same rows back."""
    records.select(F.to_json(F.struct(*records.columns), WRITTEN)).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path``, as ``line``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def read_records(lines: DataFrame, schema: StructType = LANDED_SCHEMA) -> DataFrame:
    """The record on each line that is one complete JSON object.

    Fields are read by name, unknown ones ignored; a value that does not fit
    its type is null in that field only.
    """
    record = present(one_object(parse_body(F.col("line"), schema))).alias("_record")
    return lines.select(record).select("_record.*")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """The lines that ``read_records`` leaves out."""
    return lines.select(present(F.when(one_object(parse_body(F.col("line"), ID_ONLY)).isNull(), F.col("line"))).alias("line"))
