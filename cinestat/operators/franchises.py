"""How the films of a franchise follow one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.cleaning import clean_catalog


def franchise_films(raw: DataFrame) -> DataFrame:
    """Dated catalogue films that belong to a collection, with its
    ``collection_id``; collections that share a name stay apart."""
    films = clean_catalog(raw.withColumn("collection_id", F.col("belongs_to_collection.id")), keep=("collection_id",))
    return (films.where("collection_id is not null and release_date is not null")
            .select("collection_id", "id", "title", "release_date", "revenue_musd", "vote_average"))


def timeline(films: DataFrame) -> DataFrame:
    """Each film of ``franchise_films`` with its place in the franchise.

    ``instalment`` counts by release date, then id.  ``compared_id`` is the
    nearest earlier instalment with a revenue above 0, ``revenue_ratio`` the
    film's revenue over that one's, and ``revenue_so_far_musd`` the known
    revenues up to and including the film's.  Each year of a franchise is read
    by itself, and one row per year carries over what came before, so a very
    long franchise is spread over tasks.
    """
    order = ("release_date", "id")
    earning = F.when(F.col("revenue_musd") > 0, F.struct("id", "revenue_musd"))
    films = films.withColumn("_year", F.year("release_date"))

    year = Window.partitionBy("collection_id", "_year").orderBy(*order)
    upto = year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = films.withColumns({
        "_place": F.row_number().over(year),
        "_before": F.last(earning, ignorenulls=True).over(year.rowsBetween(Window.unboundedPreceding, -1)),
        "_revenue": F.sum("revenue_musd").over(upto),
    })
    years = films.groupBy("collection_id", "_year").agg(
        F.count("*").alias("films"), F.sum("revenue_musd").alias("revenue"),
        F.max_by(earning, F.when(earning.isNotNull(), F.struct(*order))).alias("earning"))
    earlier = Window.partitionBy("collection_id").orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    carried = years.select("collection_id", "_year", F.sum("films").over(earlier).alias("_films"),
                           F.sum("revenue").over(earlier).alias("_earned"),
                           F.last("earning", ignorenulls=True).over(earlier).alias("_earning"))

    compared = F.coalesce("_before", "_earning")
    so_far = F.coalesce(F.col("_earned") + F.col("_revenue"), "_revenue", "_earned")
    return rows.join(carried, ["collection_id", "_year"]).select(
        "collection_id", (F.coalesce("_films", F.lit(0)) + F.col("_place")).cast("int").alias("instalment"),
        "id", "title", "release_date", "revenue_musd", "vote_average", compared["id"].alias("compared_id"),
        (F.col("revenue_musd") / compared["revenue_musd"]).alias("revenue_ratio"), so_far.alias("revenue_so_far_musd"))
