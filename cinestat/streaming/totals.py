"""Group totals kept current as films are upserted.

Each catalogue film contributes to one group (its franchise, its release
year): a film count and, per measure, a sum, a count of known values and a
count of NaN values.  When a newer version of a film replaces an older one,
the older contribution is withdrawn (added with sign -1) and the newer one
added.  Sums are kept as decimals, so withdrawing a value cancels it
exactly; means are finished from the parts only when read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact accumulator for the measures' sums.
SUM_TYPE = "decimal(38,12)"


@dataclass(frozen=True)
class GroupTotals:
    """Totals of ``measures`` per group ``key``, computed by ``key_of`` from
    catalogue columns; films whose key is null belong to no group."""

    name: str
    key: str
    key_of: Callable[[], Column]
    measures: tuple[str, ...]


def _parts(measure: str) -> tuple[str, str, str]:
    return f"sum_{measure}", f"known_{measure}", f"nan_{measure}"


def part_columns(spec: GroupTotals) -> list[str]:
    cols = ["films"]
    for m in spec.measures:
        cols.extend(_parts(m))
    return cols


def contributions(films: DataFrame, spec: GroupTotals, sign: int) -> DataFrame:
    """One row per film with a group: its key and its signed parts
    (``sign`` is 1 to add the films, -1 to withdraw them)."""
    s = F.lit(sign)
    cols = [spec.key_of().alias(spec.key), s.cast("long").alias("films")]
    for m in spec.measures:
        total, known, nan = _parts(m)
        value = F.col(m).cast("double")
        finite = value.isNotNull() & ~F.isnan(value)
        exact = value.cast(SUM_TYPE)
        cols.append(F.when(finite, exact if sign > 0 else -exact).alias(total))
        cols.append(F.when(value.isNotNull(), s).cast("long").alias(known))
        cols.append(F.when(F.isnan(value), s).cast("long").alias(nan))
    return films.select(*cols).where(F.col(spec.key).isNotNull())


def add_up(rows: DataFrame, spec: GroupTotals, drop_empty: bool = True) -> DataFrame:
    """Sum signed parts per group.  With ``drop_empty``, groups left without
    films disappear (a change of totals keeps them: a film can change its
    values without leaving its group)."""
    sums = [F.sum(c).alias(c) for c in part_columns(spec)]
    summed = rows.groupBy(spec.key).agg(*sums)
    filled = summed.select(
        spec.key,
        *[
            F.coalesce(F.col(c), F.lit(0).cast(SUM_TYPE if c.startswith("sum_") else "long")).alias(c)
            for c in part_columns(spec)
        ],
    )
    return filled.where(F.col("films") != 0) if drop_empty else filled


def finished_sum(measure: str) -> Column:
    total, known, nan = _parts(measure)
    return (
        F.when(F.col(nan) > 0, F.lit(float("nan")))
        .when(F.col(known) > 0, F.col(total).cast("double"))
    )


def finished_mean(measure: str) -> Column:
    total, known, nan = _parts(measure)
    return (
        F.when(F.col(nan) > 0, F.lit(float("nan")))
        .when(F.col(known) > 0, (F.col(total) / F.col(known)).cast("double"))
    )


FRANCHISES = GroupTotals(
    name="franchises",
    key="belongs_to_collection",
    key_of=lambda: F.col("belongs_to_collection"),
    measures=("budget_musd", "revenue_musd", "vote_average", "popularity"),
)

YEARS = GroupTotals(
    name="years",
    key="year",
    key_of=lambda: F.year(F.col("release_date")),
    measures=("revenue_musd",),
)


def franchise_view(totals: DataFrame) -> DataFrame:
    """Franchise totals in the shape and order of the franchise summary."""
    return totals.select(
        "belongs_to_collection",
        F.col("films").alias("movie_count"),
        finished_sum("budget_musd").alias("total_budget"),
        finished_mean("budget_musd").alias("avg_budget"),
        finished_sum("revenue_musd").alias("total_revenue"),
        finished_mean("revenue_musd").alias("avg_revenue"),
        finished_mean("vote_average").alias("avg_rating"),
        finished_mean("popularity").alias("avg_popularity"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("belongs_to_collection").asc())


def yearly_view(totals: DataFrame) -> DataFrame:
    """Yearly totals in the shape and order of the yearly revenue chart: an
    all-unknown year sums to 0.0."""
    return totals.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(finished_sum("revenue_musd"), F.lit(0.0)).alias("revenue_musd"),
    ).orderBy("year")
