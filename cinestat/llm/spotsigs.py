"""Document fingerprints from the words that follow common ones.

A few very common words serve as anchors.  Each anchor and the next two
content words after it, common words skipped, form a signature; the set of a
text's signatures is its fingerprint.  Prose is full of anchors, so short
menus and boilerplate between it leave few traces.  The beginning of a text is
an anchor too, which gives short texts a signature.

Tables, lists and texts in other languages have no anchors, or few.  In a
text without any, and in any long stretch without one, content words are
anchors whose hashes are the smallest of their neighbourhood, so that every
content word there is part of a signature.

``near_duplicates`` compares fingerprints only within neighbouring parts of
their set lengths, through inverted lists of rare signatures, and gives up a
pair as soon as lengths rule it out.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm import set_links
from cinestat.llm.ngram_join import _SPACE, _mixed, word_hashes
from cinestat.sources.staging import stage

# Anchors in English, German, French and Spanish.
ANCHORS = ("is was that with for by ist war mit den von nicht est dans par sur pour avec es con para por los se").split()
# Other common words that chains skip.
COMMON = ("the of and a an to in it on as at be are this which or from he not have der die das und ein eine im zu auf "
          "sich la le les de des du et en un une que qui pas il elle au el las y su mi lo una del").split()

STRETCH = 32  # words without an anchor beyond which content words become anchors

LIKENESS = "fingerprint binary, edited_sha256 string, edited_fingerprint binary, near_edited double, near_next double"


def _known(words: list[str]) -> np.ndarray:
    return np.unique(word_hashes(np.frombuffer(" ".join(words).encode(), np.uint8))[0])


_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in string.punctuation]] = True
_ANCHORS, _SKIPPED = _known(ANCHORS), _known(ANCHORS + COMMON)


def without_marks(data: np.ndarray) -> np.ndarray:
    """UTF-8 ``data`` with the marks at either end of words blanked; words of
    marks alone stay, so there are as many words as before."""
    mark = _MARK[data]
    for lead, wide in ((0xE2, 3), (0xC2, 2)):  # dashes and curly quotes; « » ¡ ¿
        at = np.flatnonzero(data[:len(data) - wide + 1] == lead)
        at = at[data[at + 1] == 0x80] if wide == 3 else at[np.isin(data[at + 1], (0xA1, 0xAB, 0xBB, 0xBF))]
        for k in range(wide):
            mark[at + k] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mark, [False]])))
    begins, ends = edges[::2], edges[1::2]
    space = np.concatenate([_SPACE[data], [True]])  # the last one also stands before the first byte
    outer = space[begins - 1] != space[ends]
    change = np.zeros(len(data) + 1, np.int8)
    change[begins[outer]] += 1
    change[ends[outer]] -= 1
    return np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, np.uint8(32), data)


def _chosen(hashes: np.ndarray, content: np.ndarray, anchors: np.ndarray, begins: np.ndarray, ends: np.ndarray,
            width: int) -> np.ndarray:
    """The content words that are anchors where there are no others: those
    with the smallest hash of any ``width`` successive ones in a stretch.
    ``begins`` and ``ends`` bound each content word's text."""
    around = np.concatenate([[-1], anchors, [len(hashes)]])
    next_ = np.searchsorted(around, content)
    before, after = np.maximum(around[next_ - 1], begins - 1), np.minimum(around[next_], ends)
    bare = (before == begins - 1) & (after == ends) | (after - before - 1 > STRETCH)
    content, before = content[bare], before[bare]
    if len(content) < width:
        return content[:0]
    least = np.lib.stride_tricks.sliding_window_view(hashes[content], width).argmin(1) + np.arange(len(content) - width + 1)
    return content[np.unique(least[before[width - 1:] == before[:len(before) - width + 1]])]


def signature_sets(texts: list[str | None], chain: int = 2) -> list[np.ndarray]:
    """The distinct signatures of each text, as sorted 32-bit hashes.

    A text without a whole chain has its sequence of words as one signature;
    a text without words has none.
    """
    parts = [(t or "").encode() for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts])
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    hashes, starts = word_hashes(data)
    plain = word_hashes(without_marks(data))[0]
    last = np.searchsorted(starts, ends)
    first = np.append(0, last[:-1])
    text = np.repeat(np.arange(len(parts)), last - first)
    content = np.flatnonzero(~np.isin(plain, _SKIPPED))
    anchors = np.flatnonzero(np.isin(plain, _ANCHORS))
    chosen = _chosen(hashes, content, anchors, first[text[content]], last[text[content]], chain + 1)
    begins = first[last > first]
    at = np.concatenate([anchors, begins, chosen])
    made = np.concatenate([plain[anchors], np.ones(len(begins), np.uint64), hashes[chosen]])
    own = text[at]
    after = np.searchsorted(content, np.concatenate([anchors + 1, begins, chosen + 1]))
    follow, of = np.append(hashes[content], np.uint64(0)), np.append(text[content], -1)
    inside = np.ones(len(at), bool)
    for k in range(chain):
        word = np.minimum(after + k, len(content))
        inside = of[word] == own
        made = _mixed(made + np.where(inside, follow[word], np.uint64(0)))
    inside[len(anchors) + len(begins):] = True  # chains of chosen anchors may end with the text
    made, own = made[inside], own[inside]
    made >>= np.uint64(32)
    made = np.unique(own.astype(np.uint64) << np.uint64(32) | made)
    cuts = np.searchsorted(made, np.arange(1, len(parts)).astype(np.uint64) << np.uint64(32))
    found = [x & np.uint64(0xFFFFFFFF) for x in np.split(made, cuts)] if parts else []
    for k, (begin, end) in enumerate(zip(np.append(0, last), last)):
        if end > begin and not len(found[k]):
            found[k] = _mixed(np.array([_mixed(hashes[begin:end] + np.arange(end - begin, dtype=np.uint64)).sum()],
                                       np.uint64)) >> np.uint64(32)
    return found


def to_bytes(signatures: np.ndarray) -> bytes:
    """Four bytes for each signature."""
    return signatures.astype(">u4").tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (len(both) - common)


def near_duplicates(docs: DataFrame, percent: int = 80, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, component)``: each text's number of signatures and the
    smallest id it reaches through fingerprints alike to ``percent`` or more."""
    return set_links.similar_sets(docs, signature_sets, percent, id_col=id_col, text_col=text_col, length_parts=True)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of another."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def _compare(texts: list[str]) -> list[tuple]:
    """For each text but the last: the columns of LIKENESS, by the text after it."""
    import hashlib

    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, new = signature_sets(texts), signature_sets(changed)
    return [(to_bytes(own[k]), hashlib.sha256(text.encode()).hexdigest(), to_bytes(new[k]),
             likeness(own[k], new[k]), likeness(own[k], own[k + 1])) for k, text in enumerate(changed)]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's texts, compressed."""
    for batch in batches:
        texts = pa.array([zlib.compress(text.as_py().encode(), 1) for text in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["id", "mark", "packed"])


def _unpacked(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``set_links.BYTES`` characters, and where each begins."""
    begin, size, part = 0, 0, []
    for at, packed in enumerate(texts):
        part.append(zlib.decompress(packed.as_py()).decode())
        size += len(part[-1])
        if size >= set_links.BYTES:
            yield begin, part
            begin, size, part = at + 1, 0, []
    if part:
        yield begin, part


def stability(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints survive an edit: each text's own, that of the
    text with its last third replaced by the beginning of the next document,
    and how alike they and the two documents are.

    Documents follow each other by descending id (null ids last, equal ids by
    a hash of the text), the first after the last.  Texts are compressed and
    shuffled once, into ranges of ids; only the first and last text of each
    range meet in a later step.  Null texts are empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("mark"), "text").mapInArrow(_packed, f"id {kind}, mark long, packed binary")
    order = [F.col("id").desc_nulls_last(), F.col("mark")]

    def table(ids: list, texts: list, found: list[tuple], part: int | None, first: bool, id_type) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*found)] if found else [[None] * len(ids) for _ in range(5)]
        types = [pa.binary(), pa.string(), pa.binary()] + [pa.float64()] * 2
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_type), pa.array([len(t) for t in texts], pa.int64()),
             *[pa.array(c, t) for c, t in zip(columns, types)], pa.array([part] * len(ids), pa.int32()),
             pa.array([first] * len(ids), pa.bool_()), pa.array([None] * len(ids) if part is None else texts, pa.string())],
            names=["id", "n_chars", "fingerprint", "edited_sha256", "edited_fingerprint", "near_edited", "near_next",
                   "part", "first", "text"])

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts, id_type = TaskContext.get().partitionId(), [], [], None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for begin, more in _unpacked(batch.column(2)):
                if not ids and more:
                    yield table([batch.column(0)[begin].as_py()], more[:1], [], part, True, id_type)
                ids += batch.column(0).slice(begin, len(more)).to_pylist()
                texts += more
                yield table(ids[:-1], texts[:-1], _compare(texts), None, False, id_type)
                ids, texts = ids[-1:], texts[-1:]
        if ids:
            yield table(ids, texts, [], part, False, id_type)

    schema = f"id {kind}, n_chars long, {LIKENESS}, part int, first boolean, text string"
    found = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(along, schema), "spots")

    # The last text of each range is followed by the first of the next; these are numbers of ranges, not rows.
    parts = [r[0] for r in found.where("first").select("part").orderBy("part").collect()]
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, after int")
    first = found.where("first").select(F.col("part").alias("after"), F.col("text").alias("following"))
    ends = found.where("not first and part is not null").select("id", "n_chars", "part", "text").join(follows, "part").join(first, "after")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                texts = [batch.column(2)[k].as_py(), batch.column(3)[k].as_py()]
                yield table([batch.column(0)[k].as_py()], texts[:1], _compare(texts), None, False, batch.schema.field(0).type)

    closed = ends.select("id", "n_chars", "text", "following").mapInArrow(across, schema)
    return (found.where("part is null").unionByName(closed).drop("part", "first", "text")
            .withColumnRenamed("id", id_col)
            .withColumns({name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")})
            .select(id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"))
