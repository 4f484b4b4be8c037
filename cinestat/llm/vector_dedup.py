"""Near-duplicate embeddings by filters on spherical caps.

Filters are directions; a vector enters the bucket of every filter it leans
towards by more than a threshold, and close vectors share most of theirs.
The directions are all combinations of one codeword for each half of the
coordinates, so a vector's filters are decoded from two short lists of
products instead of being tried one by one.  Vectors that share a bucket are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.components import components
from cinestat.sources.staging import stage

BLOCK = 1024


@lru_cache(maxsize=8)
def codes(dimensions: int, words: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Codewords for the first and the second half of the coordinates, of
    lengths that make every combination a unit vector."""
    draw = np.random.default_rng([seed, dimensions, words])
    halves = []
    for size in (dimensions - dimensions // 2, dimensions // 2):
        word = draw.normal(size=(words, size))
        norm = np.linalg.norm(word, axis=1, keepdims=True)
        halves.append(word / np.where(norm > 0, norm, 1) * np.sqrt(size / dimensions))
    return halves[0], halves[1]


def filters_of(unit: np.ndarray, words: int, expected: int) -> np.ndarray:
    """The filters, of all ``words ** 2``, that a unit vector leans towards
    by more than the threshold that ``expected`` of them exceed on average.

    For a vector that fewer filters lie near to, the threshold is its own:
    what its ``expected`` best ones reach.
    """
    first, second = codes(len(unit), words)
    a, b = first @ unit[:first.shape[1]], second @ unit[first.shape[1]:]
    by_a, by_b = np.argsort(-a), np.argsort(-b)
    best = np.sort((a[by_a[:expected], None] + b[by_b[:expected]]).ravel())[-expected]
    least = min(best - 1e-12, NormalDist().inv_cdf(1 - expected / words ** 2) / len(unit) ** 0.5)
    reach = np.searchsorted(-b[by_b], a - least, side="right")  # how many of b each of a combines with
    rows = np.repeat(np.arange(words), reach)
    columns = by_b[np.arange(len(rows)) - np.repeat(np.cumsum(reach) - reach, reach)]
    return np.sort(rows * words + columns)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, *, id_col: str = "vec_id",
                           vector_col: str = "embedding", group_col: str = "label", expected_filters: int = 24) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for each row.

    Vectors link if their groups are equal and their cosine is ``cosine`` or
    more.  Null, zero and incomplete vectors, null groups and null ids link
    with nothing.  Equal vectors are compared once and count as many links as
    there are rows.  The number of filters follows the number of rows, so
    buckets of unrelated vectors stay small at any size; a bucket full of
    close ones is compared in blocks, by many tasks.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("group"),
                          F.col(vector_col).alias("vector"))
    words = max(64, int((vectors.count() * expected_filters / 512) ** 0.5))
    valid = ("id is not null and `group` is not null and exists(vector, x -> x <> 0) and "
             "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    plain = F.transform("vector", lambda x: x + F.lit(0).cast("float"))  # -0.0 as 0.0
    distinct = (rows.where(valid).withColumn("vector", plain).groupBy("group", "vector")
                .agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = []
            for vector in batch.column(1):
                x = np.array(vector.as_py(), float)
                x /= np.abs(x).max()
                found.append(filters_of(x / np.linalg.norm(x), words, expected_filters))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "filters"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = stage(distinct.mapInArrow(place, f"`group` string, vector {kind}, id long, copies long, filters array<long>"),
                   "vectors")
    bucket = ["group", "size", "filter"]
    entries = placed.select("id", "group", F.size("vector").alias("size"), F.explode("filters").alias("filter"))
    shared = entries.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    split = (entries.join(shared, bucket).withColumn("own", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .join(placed.select("id", "group", "copies", "vector", "filters"), ["id", "group"])
             .select(*bucket, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "own", "id", "copies", "vector", "filters"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[int, int, int]] = []
        for key, members in groupby(stream, key=lambda row: row[:5]):
            found += bucket_links(list(members), key[2], key[3] != key[4], cosine)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_pydict(dict(zip("abn", map(list, zip(*found)))))
                found = []
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip("abn", map(list, zip(*found)))))

    order = ["group", "size", "filter", "i", "j"]
    links = stage(split.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long, n long"), "links")
    linked = links.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    classes = stage(placed.select("group", "vector", "id", "copies").join(linked, F.col("id") == F.col("a"), "left")
                    .join(components(links.select("a", "b")), F.col("id") == F.col("node"), "left")
                    .select("group", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component")), "classes")
    found = rows.withColumn("vector", F.when(F.expr(valid), plain)).join(classes, ["group", "vector"], "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def bucket_links(members: list[tuple], filter_: int, apart: bool, cosine: float) -> list[tuple[int, int, int]]:
    """Of two blocks of a bucket (or of one with itself): (id, id, number of
    vectors linked) for each vector with links, and (id, other id, 0) for
    links that join the block's groups.

    A pair that shares several filters counts in the first of them only.
    """
    _, _, _, _, _, own, ids, copies, vectors, filters = zip(*members)
    x = np.array(vectors, float)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= cosine
    np.fill_diagonal(close, False)
    if apart:
        own = np.array(own)
        close &= own[:, None] != own
    if not close.any():
        return []
    earlier = [[f for f in own_filters if f < filter_] for own_filters in filters]
    names = {f: k for k, f in enumerate(sorted({f for fs in earlier for f in fs}))}
    if names:
        has = np.zeros((len(ids), len(names)), np.float32)
        for k, fs in enumerate(earlier):
            has[k, [names[f] for f in fs]] = 1
        close &= has @ has.T == 0
    counts = close @ np.array(copies)
    found = [(ids[k], ids[k], int(counts[k])) for k in np.flatnonzero(counts)]
    group = np.arange(len(ids))
    for k in range(len(ids)):
        for other in np.flatnonzero(close[k] & (group != group[k])):
            if group[other] != group[k]:
                found.append((ids[k], ids[other], 0))
                group[group == group[other]] = group[k]
    return found
