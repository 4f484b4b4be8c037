"""The most popular films month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.upsert import newest_first

COLUMNS = ("id", "title", "popularity")  # of a version, besides those every version has


def closing_versions(versions: DataFrame) -> DataFrame:
    """The last version of each film in every month (UTC) that it was fetched
    in; ``month`` counts months from year 0."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    rows = versions.withColumn("month", F.year(day) * 12 + F.month(day) - 1)
    rows = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("id", "month").orderBy(*newest_first())))
    return rows.where("_rank = 1").select(*COLUMNS, "valid", "month")


def monthly_charts(closing: DataFrame, n: int = 10) -> DataFrame:
    """``month, position, id, title, popularity, previous_position,
    months_on_chart``: the ``n`` most popular films of the catalogue as it
    stood at the end of each month, from the first fetch's to the last one's.

    ``closing`` are stored ``closing_versions``.  A film keeps its values until
    its next version.  Films without a popularity are left out, NaN ranks first
    and ties go to the smaller id.  Films that kept their values from the same
    month to the same month compete among themselves first, so only ``n`` rows
    for each such span are repeated for its months.
    """
    last = closing.agg(F.max("month")).first()[0]
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    spans = closing.withColumn("until", F.coalesce(following - 1, F.lit(last).cast("int"))).where("valid and popularity is not null")

    def best(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("popularity"), "id")
        return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)

    months = best(spans, "month", "until").select(*COLUMNS, F.explode(F.sequence("month", "until")).alias("month"))
    film = Window.partitionBy("id").orderBy("month")
    previous = F.when(F.lag("month").over(film) == F.col("month") - 1, F.lag("position").over(film))
    return best(months, "month").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "position", *COLUMNS, previous.alias("previous_position"), F.row_number().over(film).alias("months_on_chart"))
