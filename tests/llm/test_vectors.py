"""Whitening and hard negatives against plain computations over all rows."""

import numpy as np
import pytest

from cinestat.llm import hard_negatives, queries, vectors, whitening

INCOMPLETE = [None, [None, 1.0, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 1.0]]


def test_steps_and_incomplete_vectors(spark):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate([*INCOMPLETE, [0.5, -0.001, 0.0], []])], "id int, v array<float>")
    kept = rows.where(vectors.complete(rows.v)).select("id", vectors.in_steps(rows.v, 1024, 100_000).alias("x")).collect()
    assert {r.id: r.x for r in kept} == {4: [100_512, 99_998, 100_000], 5: []}


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_matches_a_plain_fit(spark, documents, weigh_copies):
    draw = np.random.default_rng(4)
    x = (draw.normal(size=(300, 12)) * np.linspace(1, 9, 12) * 40).astype(int) + 1000
    x = np.vstack([x, x[:40], np.repeat(x[7:8], 200, 0)])
    table = spark.createDataFrame([(k, v.tolist(), 1, "n") for k, v in enumerate(x)], "vec_id long, embedding array<long>, n int, h string")
    table = table.unionByName(spark.createDataFrame([(900, None, 1, ""), (901, [None] * 12, 1, "")], table.schema)).repartition(5)
    found = whitening.whiten(table, 5, weigh_copies=weigh_copies).collect()
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    covariance = (fit - total / n).T @ (fit - total / n) / n
    values, directions = np.linalg.eigh(covariance)
    assert len(found) == 5 * len(x) and {r.n for r in found} == {n}
    white = np.zeros((len(x), 5))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == ((n * x[r.vec_id] - total) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / covariance.trace(), rel=1e-9)
        assert r.identity_error < 1e-9
    expected = (x - total / n) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    assert np.allclose(np.abs((white * expected).sum(0)), (expected ** 2).sum(0))  # one sign for all rows


def test_whitening_of_odd_tables(spark, documents):
    schema = "vec_id long, embedding array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    # Equal vectors do not vary; other lengths are fitted apart; large entries overflow the exact deviation only.
    rows = [(None, [5, 5]), (1, [5, 5]), (2, [1]), (3, [4]), (4, []), (5, [0, 0, 1 << 40]), (6, [0, 0, 0])]
    found = {(r.vec_id, r.component): r for r in whitening.whiten(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(None, 1), (None, 2), (1, 1), (1, 2), (2, 1), (3, 1), *((k, c) for k in (5, 6) for c in (1, 2, 3))}
    assert found[1, 1].whitened is None and found[1, 1].explained == 0 and found[1, 1].deviation == 0
    assert {found[2, 1].whitened, found[3, 1].whitened} == {-1, 1} and found[3, 1].deviation == 9
    assert found[5, 1].deviation is None and abs(found[5, 1].whitened) == 1 and found[5, 2].whitened is None


def mined(rows, anchors, k=5, least=80, most=100):
    """Every row tried for every anchor."""
    found = set()
    for anchor, label, x in rows:
        if not anchors(anchor):
            continue
        score = lambda row: int(np.dot(x, row[2]))
        order = lambda row: (-score(row), row[0])
        others = [r for r in rows if r[0] != anchor]
        for positive in sorted((r for r in others if r[1] == label), key=order)[:k]:
            fits = [r for r in others if r[1] != label and least * score(positive) <= 100 * score(r) <= most * score(positive)]
            found |= {(anchor, positive[0], rank, r[0], score(positive), score(r)) for rank, r in enumerate(sorted(fits, key=order)[:k], 1)}
    return found


@pytest.mark.parametrize("spread, labels", [(3, 4), (200, 10), (1, 1)])
def test_hard_negatives_match_a_full_search(spark, documents, monkeypatch, spread, labels):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", (200, 400))
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    draw = np.random.default_rng(spread)
    centre = draw.normal(size=(6, 8)) * spread  # few different values: many ties
    rows = [(k, int(draw.integers(labels)), np.round(centre[k % 6] + draw.normal(size=8) * spread / 3).astype(int).tolist()) for k in range(1500)]
    bad = [(2000, None, [1] * 8), (2010, 1, None), (2020, 1, [None] * 8), (None, 1, [1] * 8)]
    table = spark.createDataFrame([(*r, 0, "") for r in rows + bad + rows[:200]],
                                  "vec_id long, label int, embedding array<long>, score int, part string").repartition(3)
    found = hard_negatives.hard_negatives(table, table.vec_id % 50 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == mined(rows, lambda k: k % 50 == 0)


def test_hard_negatives_of_odd_tables(spark, documents):
    schema = "vec_id long, label int, embedding array<long>"
    mine = lambda rows: list(map(tuple, hard_negatives.hard_negatives(t := spark.createDataFrame(rows, schema), t.vec_id == 0).collect()))
    assert mine([]) == []
    assert mine([(0, 1, [1, 2])]) == []
    # A shorter vector is followed by zeros; an empty one scores 0.
    assert mine([(0, 1, [2, 2]), (1, 1, [5]), (2, 2, [4, 0, 9]), (3, 2, []), (4, 2, [3])]) == [(0, 1, 1, 2, 10, 8)]


def test_queries_keep_every_complete_row(spark, odd_dir):
    table = queries.table(spark, odd_dir, "embeddings")
    n = table.where(vectors.complete(table.embedding)).count()
    found = queries.whitened_embeddings(spark, odd_dir)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 8 * n and found.first().n == n
