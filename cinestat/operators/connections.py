"""How many shared films lie between one actor and every other."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.sources import files
from cinestat.sources.staging import stage_path

REACHED = "person_id bigint, film_id bigint, linked_id bigint, steps int"


@contextmanager
def reached_from(roles: DataFrame, start: int) -> Iterator[DataFrame]:
    """``person_id, film_id, linked_id, steps`` of every actor that a chain of
    shared films links to ``start``, for the body of the ``with`` block.

    ``roles`` are distinct pairs ``film_id, person_id``, stored, as each step
    reads them.  The search goes outwards: films of the people found last, then
    people in those films not found before.  Each step is written to the shared
    folder, so a lost executor costs one step at most, and a chain may be of
    any length.  A film passes on only the smallest id of those who led to it,
    so large casts are never paired.
    """
    spark = roles.sparkSession
    path = stage_path(roles, "reached")
    found = roles.where(F.col("person_id") == start).select("person_id").distinct()
    found = found.withColumns({"film_id": F.lit(None).cast("bigint"), "linked_id": F.lit(None).cast("bigint")})
    steps = 0
    try:
        while True:
            found.write.parquet(os.path.join(path, f"steps={steps}"))
            reached = spark.read.schema(REACHED).parquet(path)
            latest = reached.where(F.col("steps") == steps).select("person_id")
            if latest.isEmpty():
                break
            films = roles.join(latest, "person_id").groupBy("film_id").agg(F.min("person_id").alias("linked_id"))
            link = F.min(F.struct("film_id", "linked_id")).alias("link")
            found = (roles.join(films, "film_id").join(reached.select("person_id"), "person_id", "left_anti")
                     .groupBy("person_id").agg(link).select("person_id", "link.*"))
            steps += 1
        yield reached
    finally:
        files.remove_own(spark, path)
