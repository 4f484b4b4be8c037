"""Exact duplicates within a batch, across batches, and after a broken run."""

import hashlib
from collections import defaultdict

from cinestat.llm import queries
from cinestat.llm.digest_index import DigestIndex

SCHEMA = "doc_id long, text string, digest int, row string"


def digest(text) -> bytes:
    return hashlib.sha256(bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())).digest()


def batch(spark, rows):
    return spark.createDataFrame([(k, text, 0, "") for k, text in rows], SCHEMA).repartition(3)


def test_largest_id_stays(spark, documents, tmp_path):
    rows = [(1, "Same text"), (2, "same TEXT"), (3, "Ünlike"), (4, "ünlike"), (5, None), (6, ""), (7, "x" * 100_000),
            (None, "same text"), (None, "nameless"), (9, "twice"), (9, "twice"), (8, "x" * 100_000), (10, "😀A"), (11, "😀a")]
    found = DigestIndex(spark, str(tmp_path / "index"), 4).add(batch(spark, rows), "one").collect()
    groups = defaultdict(list)
    for k, text in rows:
        groups[digest(text)].append(k)
    largest = {d: max((k for k in ids if k is not None), default=None) for d, ids in groups.items()}
    assert sorted((str(r.doc_id), bytes(r.digest), r.keep_id, r.group_size) for r in found) == sorted(
        (str(k), digest(text), largest[digest(text)], len(groups[digest(text)])) for k, text in rows)
    kept = [(r.doc_id, bytes(r.digest)) for r in found if r.kept]
    assert sorted(kept, key=str) == sorted(((k, d) for d, k in largest.items()), key=str)  # one row of each text


def test_known_texts_are_not_kept_again(spark, documents, tmp_path):
    path = str(tmp_path / "index")
    first = DigestIndex(spark, path, 4).add(batch(spark, [(1, "a"), (2, "b"), (3, "A")]), "monday")
    assert {r.doc_id for r in first.collect() if r.kept} == {2, 3}
    # Another opening of the index keeps its number of buckets.
    index = DigestIndex(spark, path, 16)
    assert index.buckets == 4
    second = {r.doc_id: r for r in index.add(batch(spark, [(7, "a"), (8, "c"), (9, "C"), (10, "b")]), "tuesday").collect()}
    assert {k for k, r in second.items() if r.kept} == {9}
    assert (second[7].keep_id, second[7].group_size, second[10].keep_id) == (3, 1, 2)
    assert index.entries().count() == 3
    # The same batch again, as after a run that broke off.
    again = {r.doc_id: r for r in index.add(batch(spark, [(7, "a"), (8, "c"), (9, "C"), (10, "b")]), "tuesday").collect()}
    assert again == second and index.entries().count() == 3
    assert index.add(batch(spark, []), "wednesday").collect() == []


def test_the_index_is_not_shuffled(spark, documents, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    index.add(batch(spark, [(k, str(k)) for k in range(50)]), "one").collect()
    plan = index.entries().hint("merge").join(index.entries(), "digest")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SelectedBucketsCount: 4 out of 4" in plan


def test_query_returns_every_document(spark, odd_dir):
    found = queries.document_copies(spark, odd_dir).collect()
    docs = queries.table(spark, odd_dir, "documents").select("doc_id", "text").collect()
    assert sorted((r.doc_id, r.text_sha256) for r in found) == sorted((r.doc_id, digest(r.text).hex()) for r in docs)
    assert sum(r.kept for r in found) == len({digest(r.text) for r in docs})
