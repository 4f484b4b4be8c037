"""Packing token sequences into training windows with bounded space.

Each partition keeps a fixed number of open windows.  A piece goes into the
fullest window it fits; if it fits none, the fullest window takes as much of
it as it has room for and is written out, and the rest starts a new window.
What the partitions leave open at their end is merged: a few partitions'
leftovers together are cut to whole windows, and the last remainder to
lengths that need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm import bpe
from cinestat.sources.staging import stage

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
         "part int, ids binary")
MERGED = 1 << 62  # sequence ids of merged leftovers start here


class Encoder:
    """Token ids as little-endian 32-bit numbers, a word at a time."""

    def __init__(self, data: bytes):
        self.vocabulary = bpe.vocabulary(data)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.vocabulary.ids,
                                          special_tokens={})
        self.words = bpe.Memo(lambda word: self._piece(" " + word))

    def _piece(self, piece: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        found = []
        for part, special in self.vocabulary.sections(text):
            first, *rest = bpe.words(part)
            found.append(self._piece(first))
            found += map(self.words.__getitem__, rest)
            if special is not None:
                found.append(special.to_bytes(4, "little"))
        return b"".join(found)


@lru_cache(maxsize=1)
def encoder(data: bytes) -> Encoder:
    return Encoder(data)


class Rows:
    """Pieces on their way out, a batch of columns at a time."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows = schema, []

    def window(self, pieces: list[tuple], sequence: int, part: int, keep_ids: bool = False) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, zlib.crc32(ids), total, sequence, offset, part,
                              ids if keep_ids else None))
            offset += length

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(self.schema)
        made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)],
                                          schema=self.schema)
        self.rows = []
        return made


class OpenWindows:
    """At most ``most`` unfinished windows, each a list of pieces."""

    def __init__(self, size: int, most: int, least_piece: int, write):
        self.size, self.most, self.least_piece, self.write = size, most, least_piece, write
        self.room: list[int] = []
        self.pieces: list[list[tuple]] = []

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        while len(ids) >= 4 * self.size:  # whole windows of their own
            self.write([(doc, start, ids[:4 * self.size], total)])
            start, ids = start + self.size, ids[4 * self.size:]
        length = len(ids) // 4
        if not length:
            return
        fits = [room for room in self.room if room >= length]
        if fits:
            at = self.room.index(min(fits))
        else:
            if len(self.room) == self.most:
                fullest = self.room.index(min(self.room))
                if self.room[fullest] >= self.least_piece:
                    cut = self.room[fullest]
                    self.pieces[fullest].append((doc, start, ids[:4 * cut], total))
                    start, ids, length = start + cut, ids[4 * cut:], length - cut
                self._close(fullest)
            at = len(self.room)
            self.room.append(self.size)
            self.pieces.append([])
        self.pieces[at].append((doc, start, ids, total))
        self.room[at] -= length
        if not self.room[at]:
            self._close(at)

    def _close(self, at: int) -> None:
        self.write(self.pieces.pop(at))
        self.room.pop(at)


def pack(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
         size: int = 2048, open_windows: int = 32, end_id: int = 1, least_piece: int = 16,
         merge_parts: int = 64) -> DataFrame:
    """One row per piece of a document: its place in the document and in its
    sequence, with the CRC-32 of its ids.

    A document is its text's ids and ``end_id``; a null text is empty, so it
    is that one id.  Repeated rows are packed as often as they occur; ids may
    be null or repeat.  An empty table gives no rows.  Every sequence holds
    at most ``size`` tokens; one is left short of ``size`` only if fewer than
    ``least_piece`` places are free or its length is a power of two.

    The first pass is written to the session's shared folder, so a lost
    executor never changes sequences that were already merged.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, {PIECE}"
    data = docs.sparkSession.sparkContext.broadcast(bpe.read_file(tokenizer_file))
    end = end_id.to_bytes(4, "little")
    arrow = _arrow_schema(docs, schema)

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(data.value).encode
        part = TaskContext.get().partitionId()
        rows, written = Rows(arrow), [part << 32]

        def write(pieces: list[tuple], keep_ids: bool = False) -> None:
            rows.window(pieces, written[0], part, keep_ids)
            written[0] += 1

        windows = OpenWindows(size, open_windows, least_piece, write)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                windows.add(doc, 0, ids, len(ids) // 4)
            yield rows.batch()
        for pieces in windows.pieces:
            write(pieces, keep_ids=True)
        yield rows.batch()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        """Leftovers of a few partitions, cut to whole windows."""
        sequence = MERGED + (key[0].as_py() << 32)
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        columns = [table.column(c).to_pylist() for c in (id_col, "start", "ids", "doc_tokens")]
        left = sum(map(len, columns[2])) // 4
        rows, window, room = Rows(arrow), [], 0
        for doc, start, ids, total in zip(*columns):
            while ids:
                if not room:  # the last remainder goes into lengths that are powers of two
                    room = size if left >= size else 1 << left.bit_length() - 1
                cut = min(room, len(ids) // 4)
                window.append((doc, start, ids[:4 * cut], total))
                start, ids, room, left = start + cut, ids[4 * cut:], room - cut, left - cut
                if not room:
                    rows.window(window, sequence, 0)
                    window, sequence = [], sequence + 1
        return pa.Table.from_batches([rows.batch()])

    first = stage(docs.select(id_col, text_col).mapInArrow(first_pass, schema), "packing")
    merged = (first.where("ids is not null")
              .groupBy(F.expr(f"part div {merge_parts}").alias("parts"))
              .applyInArrow(merge, schema))
    return first.where("ids is null").unionByName(merged).drop("part", "ids")


def _arrow_schema(docs: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
