"""Profit and return on investment of catalogue films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.functions import columns as C


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")


def with_profit(df: DataFrame) -> DataFrame:
    """``profit_musd`` = revenue - budget, null if either is unknown."""
    _require(df, "revenue_musd", "budget_musd")
    return df.withColumn("profit_musd", F.expr(C.profit("revenue_musd", "budget_musd")))


def with_roi(df: DataFrame) -> DataFrame:
    """``roi`` = revenue / budget when budget > 0: a gross multiple."""
    _require(df, "revenue_musd", "budget_musd")
    return df.withColumn("roi", F.expr(C.gross_multiple("revenue_musd", "budget_musd")))


def with_kpis(df: DataFrame) -> DataFrame:
    """The clean catalogue plus ``profit_musd`` and ``roi``, in one
    projection; neither where a source has no budgets or no revenues."""
    if not {"revenue_musd", "budget_musd"} <= set(df.columns):
        return df
    return df.selectExpr(
        "*",
        f"{C.profit('revenue_musd', 'budget_musd')} AS profit_musd",
        f"{C.gross_multiple('revenue_musd', 'budget_musd')} AS roi",
    )
