"""Similarity joins against brute force over all pairs."""

import hashlib
import random

import numpy as np
import pytest

from cinestat.llm import ngram_join, set_links, spotsigs, vector_dedup


def classes(nodes, linked) -> dict:
    """The smallest node each node reaches."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, n) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def made_up_texts() -> list[tuple]:
    """Short texts of few different words, a chain of growing texts, copies,
    and edited copies of a longer text."""
    draw = random.Random(5)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randint(0, 25))) for _ in range(150)]
    texts += [" ".join(map(str, range(k))) for k in range(3, 40)]
    base = [f"w{draw.randint(0, 500)}" for _ in range(120)]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = "edit"
        texts.append(" ".join(copy))
    return [(k, t) for k, t in enumerate([None, *texts, "A B C", "a b c"])]


@pytest.mark.parametrize("words, percent", [(1, 80), (4, 85)])
def test_ngram_join_finds_every_link(spark, documents, words, percent):
    rows = made_up_texts()
    sets = {k: shingles(t, words) for k, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = classes(sets, linked)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["id"]: (r["size"], r["component"]) for r in ngram_join.near_duplicates(table, words=words, percent=percent).collect()}
    assert found == {k: (len(s), expected[k]) for k, s in sets.items()}


def test_repeated_rows_keep_their_links(spark):
    draw = random.Random(8)
    rows = []
    for family in range(12):
        base = [f"{family}w{k}" for k in range(60)]
        for _ in range(6):
            base = list(base)
            base[draw.randrange(len(base))] = f"edit{draw.randint(0, 9)}"
            rows.append((len(rows), " ".join(base)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once, twice = ({(r["id"], r["component"]) for r in ngram_join.near_duplicates(t, words=1).collect()}
                   for t in (table, table.union(table)))
    assert once == twice and len({component for _, component in once}) < len(rows)


def test_a_large_family_is_joined_without_all_its_pairs(spark, monkeypatch):
    """The first text of the family's list is not similar to any other in it."""
    shared, frequent = [f"w{k}" for k in range(115)], [f"x{k}" for k in range(34)]
    texts = [shared + frequent] + [shared + [f"edit{k}-{n}" for n in range(5)] for k in range(60)]
    texts += [frequent + [f"own{k}-{n}" for n in range(86)] for k in range(100)]
    compared, similar = [], set_links._similar

    def counted(docs, pairs, *more):
        compared.append(pairs.count())
        return similar(docs, pairs, *more)

    monkeypatch.setattr(set_links, "_similar", counted)
    monkeypatch.setattr(set_links, "BLOCK", 32)
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r["id"]: r["component"] for r in ngram_join.near_duplicates(table, words=1).collect()}
    assert found == {k: 1 if 1 <= k <= 60 else k for k in range(len(texts))}
    assert sum(compared) < 3 * 60, compared


def test_texts_are_hashed_a_few_at_a_time(spark, documents):
    def make(texts):
        if len(texts) > 1000 or sum(len(t) for t in texts[:-1]) > 1 << 19:
            raise ValueError(f"{len(texts)} texts at once")
        return [np.array([len(t)], np.uint64) for t in texts]

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for count, size in ((2500, 10), (30, 100_000)):
        table = spark.range(count).selectExpr("id as doc_id", f"repeat('x', {size}) as text").coalesce(1)
        assert {r["component"] for r in set_links.similar_sets(table, make, 80).collect()} == {0}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_ids_are_told_from_most_others(spark, documents):
    ids = spark.range(0, 30_000, 3)
    passed = {r.id for r in spark.range(30_000).where(set_links.possibly_in(ids)("id")).collect()}
    assert passed >= set(range(0, 30_000, 3)) and len(passed) < 11_000
    assert spark.range(100).where(set_links.possibly_in(ids.where("false"))("id")).collect() == []


def test_ngram_join_handles_odd_tables(documents):
    assert ngram_join.near_duplicates(documents.where("false")).collect() == []
    found = {r["id"]: r["component"] for r in ngram_join.near_duplicates(documents).collect()}
    assert found[3] == found[4] == 3
    assert found[0] == 0 and found[1] == 1 and found[2] == 2


def test_fingerprints_survive_edits(documents):
    rows = {r.doc_id: r for r in spotsigs.stability(documents).collect()}
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    order = sorted(texts, reverse=True)
    for own, following in zip(order, order[1:] + order[:1]):
        edited = spotsigs.edited(texts[own], texts[following])
        assert rows[own].n_chars == len(texts[own])
        assert rows[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[own].near_edited <= 1
    assert rows[3].fingerprint == rows[4].fingerprint and rows[4].near_next == 1
    assert spotsigs.stability(documents.where("false")).collect() == []


def test_fingerprints_cover_texts_without_anchors():
    draw = random.Random(6)
    start = "Soup Salad "
    menus = [start + " ".join(f"dish{draw.randint(0, 999)}" for _ in range(60)) for _ in range(2)]
    one, two, changed = spotsigs.signature_sets([*menus, spotsigs.edited(*menus)])
    assert spotsigs.likeness(one, two) < 0.2
    assert 0.3 < spotsigs.likeness(one, changed) < 0.9
    # One anchor at the beginning does not speak for a long table after it.
    one, two = spotsigs.signature_sets(["This is " + menu for menu in menus])
    assert spotsigs.likeness(one, two) < 0.2
    # Every word counts, the last ones too.
    words = menus[0].split()
    for k in range(len(words)):
        one, two = spotsigs.signature_sets([" ".join(words), " ".join([*words[:k], "other", *words[k + 1:]])])
        assert spotsigs.likeness(one, two) < 1


def test_anchors_are_found_beside_marks():
    plain, marked = spotsigs.signature_sets(["x y it is green tea", "x y it «is», green tea"])
    assert len(plain) == len(marked) == 2


def test_fingerprints_join_copies(documents):
    found = {r["id"]: r["component"] for r in spotsigs.near_duplicates(documents).collect()}
    assert found[4] == 3 and found[7] == 7


def test_vectors_link_as_by_brute_force(spark, documents):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 32))
    x = np.vstack([base, base[:20] + draw.normal(size=(20, 32)) * 0.2, base[:3], base[:1] * 2]).astype(np.float32)
    rows = [(k, v.tolist(), int(k % 20 == 0)) for k, v in enumerate(x)]
    bad = [(100, None, 0), (101, [0.0] * 32, 0), (102, [float("nan")] * 32, 0), (103, [None] * 32, 0), (104, x[0].tolist(), None)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").repartition(3)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    expected = classes(range(len(x)), zip(*map(np.ndarray.tolist, np.nonzero(close))))
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    got = sum(found[k].n_links for k in range(len(x)))
    assert close.sum() >= got >= 0.95 * close.sum()
    assert np.mean([found[k].component_id == expected[k] for k in range(len(x))]) >= 0.95
    assert all(found[k].n_links == 0 and found[k].kept for k in range(100, 105))
    assert vector_dedup.near_duplicate_vectors(table.where("false")).collect() == []
