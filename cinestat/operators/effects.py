"""What each person adds to the revenue of their films."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cinestat.operators.cleaning import clean_catalog
from cinestat.operators.related import cast_and_directors
from cinestat.sources.staging import stage, staged

PENALTY = 10.0
PRECISION = 1e-7  # of the solution, by the size of what is left to explain


def earning_films(raw: DataFrame) -> DataFrame:
    """``id, people, x, y`` of each catalogue film with a budget and a revenue:
    its distinct cast and directors and the logarithms of the two."""
    films = clean_catalog(raw.withColumn("people", cast_and_directors()), keep=("people",))
    return films.where("budget_musd > 0 and revenue_musd > 0").select("id", "people", F.log("budget_musd").alias("x"), F.log("revenue_musd").alias("y"))


def people_effects(films: DataFrame, penalty: float = PENALTY, precision: float = PRECISION) -> DataFrame:
    """``person_id, film_count, revenue_factor`` for everybody in ``films``.

    The logarithm of revenue is a line on that of budget plus one effect for
    each of the film's people.  Line and effects together minimise the squared
    errors plus ``penalty`` times the squared effects; the factor is e to the
    power of the effect.

    The equations are solved by conjugate gradients.  A step sends every
    person's value to their films and the films' sums back, as two joins with
    partial sums, and takes out what the line explains by itself; only a few
    totals reach the driver.  So neither the number of people nor one person's
    films need to fit in one task.  The joins are shuffled even where a side is
    small: a broadcast would pass it through the driver again in every step.
    """
    x, y, count = F.col("x"), F.col("y"), F.col("film_count")
    with ExitStack() as tables:

        def stored(df: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
            seen = Observation()
            rows = tables.enter_context(staged(df.observe(seen, *[total.alias(name) for name, total in totals.items()]), "effects"))
            return rows, seen.get

        films, line = stored(films, films=F.count("*"), x=F.avg(x), y=F.avg(y), spread=F.var_pop(x), common=F.covar_pop(x, y))
        spread = line["spread"] or 1.0  # with one budget there is no slope to take out
        roles, _ = stored(films.select("id", F.explode("people").alias("person_id"), (x - F.lit(line["x"])).alias("x"), (y - F.lit(line["y"])).alias("y")),
                          roles=F.count("*"))
        sums = roles.groupBy("person_id").agg(F.count("*").alias("film_count"), F.sum("x").alias("x"), F.sum("y").alias("y"))
        scale = count + F.lit(penalty)
        rest = y - F.lit((line["common"] or 0.0) / spread) * x
        people, start = stored(sums.select("person_id", "film_count", "x", F.lit(0.0).alias("effect"), rest.alias("rest"), (rest / scale).alias("step")),
                               left=F.sum(F.col("rest") * F.col("step")))
        start = left = start["left"] or 0.0
        while left > precision ** 2 * start:
            own = people.agg(F.sum(count * F.col("step")).alias("level"), F.sum(x * F.col("step")).alias("slope")).first()
            level, slope = own["level"] / line["films"], own["slope"] / line["films"] / spread
            by_film = roles.join(people.select("person_id", "step").hint("shuffle_hash"), "person_id").groupBy("id").agg(F.sum("step").alias("sum"))
            back = roles.select("id", "person_id").join(by_film.hint("shuffle_hash"), "id").groupBy("person_id").agg(F.sum("sum").alias("sum"))
            change = F.col("sum") - F.lit(level) * count - F.lit(slope) * x + F.lit(penalty) * F.col("step")
            people, total = stored(people.join(back.hint("shuffle_hash"), "person_id").withColumn("change", change).drop("sum"),
                                   left=F.sum(F.col("rest") * F.col("rest") / scale), along=F.sum(F.col("step") * F.col("change")),
                                   cross=F.sum(F.col("rest") * F.col("change") / scale), square=F.sum(F.col("change") * F.col("change") / scale))
            length = total["left"] / total["along"]
            left = max(total["left"] - 2 * length * total["cross"] + length ** 2 * total["square"], 0.0)
            rest = F.col("rest") - F.lit(length) * F.col("change")
            people = people.select("person_id", "film_count", "x", (F.col("effect") + F.lit(length) * F.col("step")).alias("effect"), rest.alias("rest"),
                                   (rest / scale + F.lit(left / total["left"]) * F.col("step")).alias("step"))
        return stage(people.select("person_id", "film_count", F.exp("effect").alias("revenue_factor")), "people-effects")
