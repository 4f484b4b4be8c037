"""Top-k rankings of catalogue films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.schema import RANKING_COLUMNS

MIN_BUDGET, MIN_VOTES = 10, 10  # million dollars, votes

# The standard rankings: the score, and a column with the least value it must have.
STANDARD = {
    "top_revenue": ("revenue_musd", None, None),
    "top_budget": ("budget_musd", None, None),
    "top_profit": ("profit_musd", None, None),
    "top_roi": ("roi", "budget_musd", MIN_BUDGET),
    "top_rated": ("vote_average", "vote_count", MIN_VOTES),
    "top_popular": ("popularity", None, None),
}


def rank(
    df: DataFrame,
    by: str,
    n: int = 10,
    ascending: bool = False,
    min_budget: float | None = None,
    min_votes: float | None = None,
) -> DataFrame:
    """The ``n`` films with the highest (or lowest) ``by``, ties by smaller id.

    Films with a null score are left out; ``min_budget`` and ``min_votes`` are
    inclusive floors on ``budget_musd`` and ``vote_count``, skipped where the
    source has no such column.  NaN ranks above
    every number.  Sort plus limit plans as a top-k in every task followed by
    one merge of ``n`` rows per task, never a global sort.
    """
    if by not in df.columns:
        raise ValueError(f"missing column: {by}")
    floors = [(min_budget, "budget_musd"), (min_votes, "vote_count")]
    kept = df.where(F.col(by).isNotNull())
    for floor, col in floors:
        if floor is not None and col in df.columns:
            kept = kept.where(F.col(col) >= F.lit(floor))
    score = F.col(by).asc() if ascending else F.col(by).desc()
    cols = [c for c in RANKING_COLUMNS if c in df.columns]
    if by not in cols:
        cols.append(by)
    return kept.orderBy(score, F.col("id").asc()).limit(n).select(*cols)


def top_revenue(df: DataFrame, n: int = 5) -> DataFrame:
    return rank(df, "revenue_musd", n)


def top_budget(df: DataFrame, n: int = 5) -> DataFrame:
    return rank(df, "budget_musd", n)


def top_profit(df: DataFrame, n: int = 5) -> DataFrame:
    return rank(df, "profit_musd", n)


def bottom_profit(df: DataFrame, n: int = 10) -> DataFrame:
    return rank(df, "profit_musd", n, ascending=True)


def top_roi(df: DataFrame, n: int = 5, min_budget: float = MIN_BUDGET) -> DataFrame:
    return rank(df, "roi", n, min_budget=min_budget)


def top_rated(df: DataFrame, n: int = 5, min_votes: float = MIN_VOTES) -> DataFrame:
    return rank(df, "vote_average", n, min_votes=min_votes)


def top_popular(df: DataFrame, n: int = 5) -> DataFrame:
    return rank(df, "popularity", n)


def first_rows(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, all columns."""
    return df.orderBy(F.col(key).asc()).limit(n)


def standard_rankings(df: DataFrame, n: int = 5) -> DataFrame:
    """``ranking, position, id, title, score`` of every standard ranking that
    the columns of ``df`` allow.

    A ranking without its score column is left out, and a floor on an absent
    column is not applied.  All rankings are taken from one pass over the
    films; each task keeps its best ``n`` of each before the shuffle.
    """
    entries = []
    for name, (by, floor_col, floor) in STANDARD.items():
        if by in df.columns:
            score = F.col(by).cast("double")
            if floor_col in df.columns:
                score = F.when(F.col(floor_col) >= floor, score)
            entries.append(F.struct(F.lit(name).alias("ranking"), score.alias("score")))
    if not entries:
        return df.sparkSession.createDataFrame([], "ranking string, position int, id bigint, title string, score double")
    order = Window.partitionBy("ranking").orderBy(F.desc("score"), "id")
    scored = df.select("id", "title", F.inline(F.array(*entries))).where("score is not null")
    return (scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
            .select("ranking", "position", "id", "title", "score"))
