"""Revenue estimates from the rest of a film's catalogue entry."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.schema import NAME_SEPARATOR
from cinestat.sources.staging import stage, staged

FOLDS = 5
LABEL_SLOTS = 32  # genres and languages are hashed into so many features


def _log(col: str) -> Column:
    """The logarithm of a positive number, else null."""
    value = F.col(col).cast("double")
    return F.when((value > 0) & (value < 1e300), F.log(value))


def features(films: DataFrame) -> DataFrame:
    """``id``, ``revenue_musd`` and numbers ``x0, x1, ...`` that describe each
    film; what is unknown is 0 and marked by a number of its own."""
    plain = [_log(c) for c in ("budget_musd", "runtime", "popularity", "vote_count", "cast_size", "crew_size")]
    rating = F.when(F.col("vote_average").between(0, 10), F.col("vote_average"))
    year = (F.year("release_date") - 2000) / 10
    known = [*plain, plain[0] * plain[0], plain[3] * plain[3], rating, year]
    labels = F.array_union(F.coalesce(F.split("genres", "\\Q" + NAME_SEPARATOR + "\\E"), F.array().cast("array<string>")),
                           F.array(F.concat(F.lit("language "), F.coalesce("original_language", F.lit("")))))
    slots = F.transform(labels, lambda label: F.pmod(F.xxhash64(label), F.lit(LABEL_SLOTS)))
    companies = F.size(F.split(F.coalesce("production_companies", F.lit("")), "\\Q" + NAME_SEPARATOR + "\\E"))
    numbers = [F.coalesce(x, F.lit(0.0)) for x in known] + [x.isNull() for x in (*plain, rating, year)]
    numbers += [F.col("belongs_to_collection").isNotNull(), F.least(companies, F.lit(20))]
    rows = films.select("id", "revenue_musd", slots.alias("slots"), *[x.cast("double").alias(f"x{k}") for k, x in enumerate(numbers)])
    more = [F.array_contains("slots", F.lit(slot).cast("long")).cast("double").alias(f"x{len(numbers) + slot}") for slot in range(LABEL_SLOTS)]
    return rows.select(*[c for c in rows.columns if c != "slots"], *more)


def revenue_estimates(films: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``id, revenue_musd, estimated_revenue_musd`` for each catalogue film.

    Films are dealt into ``folds`` parts by their ids.  Those of a part are
    estimated by a linear model of the logarithm of revenue, fitted to the
    known revenues of all other parts, so no film's own revenue ever enters
    its estimate.  Estimates stay within the revenues that the model has seen.
    A film whose model has seen none is put at one million dollars; without
    any known revenue all estimates are null.
    """
    fold = F.pmod(F.xxhash64("id"), F.lit(folds))
    numbers = [c for c in features(films).columns if c.startswith("x")]
    with staged(features(films).withColumn("fold", fold), "film-features") as rows:
        rows = VectorAssembler(inputCols=numbers, outputCol="features").transform(rows).drop(*numbers)
        known = rows.where("revenue_musd > 0 and revenue_musd < double('infinity')").withColumn("label", F.log("revenue_musd"))
        seen = {r["fold"]: r for r in known.groupBy("fold").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
        parts = []
        for k in range(folds):
            own, others = rows.where(F.col("fold") == k), [r for part, r in seen.items() if part != k]
            estimate = F.lit(1.0 if seen else None).cast("double")
            if others:
                model = LinearRegression(regParam=0.01, solver="normal").fit(known.where(F.col("fold") != k))
                own = model.transform(own)
                low, high = min(r["low"] for r in others), max(r["high"] for r in others)
                estimate = F.exp(F.least(F.greatest("prediction", F.lit(low)), F.lit(high)))
            parts.append(own.select("id", "revenue_musd", estimate.alias("estimated_revenue_musd")))
        return stage(reduce(DataFrame.unionByName, parts), "revenue-estimates")  # before the features are removed
