"""The tables behind the catalogue's charts, computed on the cluster.

Nothing is collected: each function returns the rows a chart would plot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.operators.summaries import franchise_performance
from cinestat.schema import NAME_SEPARATOR

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959964


def points(df: DataFrame, cols: Sequence[str], drop_nan: bool = False) -> DataFrame:
    """``cols`` of the rows where all but the first (the key) are known."""
    measures = cols[1:]
    known = F.lit(True)
    for c in measures:
        known = known & F.col(c).isNotNull()
        if drop_nan:
            known = known & ~F.isnan(F.col(c))
    return df.where(known).select(*cols)


def budget_revenue_points(df: DataFrame) -> DataFrame:
    return points(df, ("id", "budget_musd", "revenue_musd"))


def popularity_rating_points(df: DataFrame) -> DataFrame:
    return points(df, ("id", "vote_average", "popularity", "vote_count"), drop_nan=True)


def linear_fit(df: DataFrame, x: str = "budget_musd", y: str = "revenue_musd") -> DataFrame:
    """One row: ``n`` complete pairs, and the least-squares ``slope`` and
    ``intercept`` of y on x; both null below two pairs or for constant x."""
    return df.agg(
        F.regr_count(F.col(y), F.col(x)).cast("long").alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    )


def fit_band(df: DataFrame, x: str = "budget_musd", y: str = "revenue_musd", steps: int = 100) -> DataFrame:
    """The fitted line and its 95% band on ``steps`` even points from the
    smallest to the largest x of the complete pairs.

    ``lo``/``hi`` = fit -/+ z * s * sqrt(1/n + (x - mean)^2 / Sxx), with
    s^2 = (Syy - Sxy^2 / Sxx) / (n - 2); null unless n > 2 and Sxx > 0.
    One global aggregate, then ``steps`` rows generated from it.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.avg(x).alias("x_mean"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    ).where(F.col("n") > 0)
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
    xs = F.col("x_min") + F.col("step") * (F.col("x_max") - F.col("x_min")) / F.lit(steps - 1)
    fit = F.col("intercept") + F.col("slope") * F.col("x")
    # The residual variance is never negative; rounding can make it a tiny
    # negative number when the pairs lie on a line, so it is clamped at 0.
    s2 = F.greatest((F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2), F.lit(0.0))
    half = F.lit(Z_95) * F.sqrt(s2) * F.sqrt(1.0 / F.col("n") + F.pow(F.col("x") - F.col("x_mean"), 2) / F.col("sxx"))
    banded = (F.col("n") > 2) & (F.col("sxx") > 0)
    return (
        grid.withColumn("x", xs)
        .withColumn("fit", fit)
        .select(
            F.col("step").cast("int").alias("step"),
            "x",
            "fit",
            F.when(banded, F.col("fit") - half).alias("lo"),
            F.when(banded, F.col("fit") + half).alias("hi"),
        )
    )


def explode_labels(
    df: DataFrame,
    col: str = "genres",
    sep: str = NAME_SEPARATOR,
    name: str = "genre",
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """One row per film and label of the ``sep``-joined text, split on the
    literal separator (quoted, not a pattern); empty and null labels are
    dropped, repeats kept, labels neither trimmed nor case-folded."""
    pattern = "\\Q" + sep + "\\E"
    return (
        df.select(*keep, F.explode(F.split(F.col(col), pattern)).alias(name))
        .where(F.col(name).isNotNull() & (F.col(name) != ""))
    )


def roi_by_genre(df: DataFrame) -> DataFrame:
    """``genre, avg_roi``: unweighted mean ROI of the films carrying each
    label; by mean descending, nulls last, then genre."""
    return (
        explode_labels(df, keep=("roi",))
        .groupBy("genre")
        .agg(F.avg("roi").alias("avg_roi"))
        .orderBy(F.col("avg_roi").desc_nulls_last(), F.col("genre").asc())
    )


def genre_performance(df: DataFrame) -> DataFrame:
    """Per genre label: film count, budget and revenue totals, mean revenue,
    mean rating and mean ROI, each film counting fully in each of its
    genres; by total revenue, then genre."""
    labelled = explode_labels(df, keep=("budget_musd", "revenue_musd", "vote_average", "roi"))
    return (
        labelled.groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("budget_musd").alias("total_budget"),
            F.sum("revenue_musd").alias("total_revenue"),
            F.avg("revenue_musd").alias("avg_revenue"),
            F.avg("vote_average").alias("avg_rating"),
            F.avg("roi").alias("avg_roi"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("genre").asc())
    )


def franchise_chart(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` franchises with the highest total revenue, with mean rating."""
    return franchise_performance(df).limit(n).select("belongs_to_collection", "total_revenue", "avg_rating")


def yearly_revenue(df: DataFrame, date: str = "release_date", revenue: str = "revenue_musd") -> DataFrame:
    """``year, revenue_musd``: revenue summed per release year, ascending.
    Films without a date are left out; an all-null year sums to 0.0."""
    return (
        df.where(F.col(date).isNotNull())
        .groupBy(F.year(F.col(date)).alias("year"))
        .agg(F.coalesce(F.sum(revenue), F.lit(0.0)).alias(revenue))
        .orderBy("year")
    )


def comparison_long(comparison: DataFrame) -> DataFrame:
    """The franchise-versus-standalone comparison as ``collection_status,
    Metric, Value`` rows; popularity left out, null and NaN values kept."""
    metrics = [c for c in ("revenue_musd", "budget_musd", "vote_average", "median_roi") if c in comparison.columns]
    return comparison.unpivot(["collection_status"], metrics, "Metric", "Value")
