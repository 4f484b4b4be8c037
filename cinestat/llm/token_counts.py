"""Token counts from a counting transducer compiled out of a BPE vocabulary.

Reading a word byte by byte, the number of tokens of what has been read so
far goes up, stays or even falls when tokens merge; the transducer writes
that change on each transition, so a word's count is the sum along its path
and no token is ever built.  What can still matter of the bytes read is
finite: the tokens that may yet grow (suffixes that begin a vocabulary
entry), each with the last token before it and its count.  That is a state.
States and transitions are compiled when a text first needs them.

A long text is cut into chunks anywhere.  A chunk does not know the state it
is entered in, but every word start puts the transducer into one known state,
so the chunk's map from entry state to exit state and count is its text
before the first word start, a fixed count, and its open last word.  Maps
compose associatively and are combined pairwise, level by level.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import bpe

CHUNK = 1 << 16


class State(dict):
    """Transitions by byte: the next state and the change in token count.

    ``text`` is what may still grow into tokens; ``places`` has, for each
    place in it where such a token may begin, the last token before that
    place and the count up to there, relative to the whole count.
    """

    __slots__ = ("machine", "text", "places")

    def __init__(self, machine: Transducer, text: bytes, places: tuple):
        super().__init__()
        self.machine, self.text, self.places = machine, text, places

    def __missing__(self, byte: int) -> tuple[State, int]:
        move = self[byte] = self.machine.compile(self.text + bytes((byte,)), self.places)
        return move


class Transducer:
    """Deterministic; ``run`` returns the sum of what the transitions emit."""

    def __init__(self, vocabulary: bpe.Vocabulary, most_states: int = 200_000):
        self.ids = {t: i for t, i in vocabulary.ids.items() if i in vocabulary.reachable}
        self.apart = vocabulary.apart
        self.growing = {t[:k] for t in self.ids for k in range(1, len(t))}
        self.most_states = most_states
        self.states: dict[tuple, State] = {}
        self.start = self._state(b"", ((0, -1, 0),))

    def _state(self, text: bytes, places: tuple) -> State:
        key = (text, places)
        if key not in self.states:
            self.states[key] = State(self, text, places)
        return self.states[key]

    def run(self, word: bytes) -> int:
        if len(self.states) > self.most_states:
            for state in self.states.values():
                state.clear()
            self.states = {(self.start.text, self.start.places): self.start}
        state, total = self.start, 0
        for byte in word:
            state, change = state[byte]
            total += change
        return total

    def compile(self, text: bytes, places: tuple) -> tuple[State, int]:
        """The state after ``text``, whose last byte was just read, and the
        change in count that reading it brought."""
        live, last, count = [], -1, 0
        for start, before, tokens in places:
            piece = text[start:]
            number = self.ids.get(piece)
            if last < 0 and number is not None and (before < 0 or self.apart[before << 32 | number]):
                last, count = number, tokens + 1
            if piece in self.growing:
                live.append((start, before, tokens))
        live.append((len(text), last, count))
        cut = live[0][0]
        places = tuple([(start - cut, before, tokens - count) for start, before, tokens in live])
        return self._state(text[cut:], places), count


class ChunkMap(NamedTuple):
    """What a chunk does to the state it is entered in: ``head`` is read in
    that state; from the first word start on, ``count`` tokens end inside the
    chunk and ``tail`` is left open (None: no word starts in the chunk)."""

    head: str
    count: int = 0
    tail: str | None = None


class Counter:
    def __init__(self, data: bytes):
        self.vocabulary = bpe.vocabulary(data)
        self.transducer = Transducer(self.vocabulary)
        self.words = bpe.Memo(lambda word: self._piece(" " + word), 200_000)

    def _piece(self, piece: str) -> int:
        return sum([self.transducer.run(unit.encode()) for unit in bpe.pretokens(piece)])

    def _open(self, text: str) -> int:
        first, *rest = bpe.words(text)
        return self._piece(first) + sum(map(self.words.__getitem__, rest))

    def chunk_map(self, chunk: str) -> ChunkMap:
        head, *rest = bpe.words(chunk)
        if not rest:
            return ChunkMap(head)
        return ChunkMap(head, sum(map(self.words.__getitem__, rest[:-1])), " " + rest[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read as one."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self._open(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        total = 0
        for part, special in self.vocabulary.sections(text):
            total += special is not None
            if len(part) <= chunk:
                total += self._open(part)
                continue
            maps = [self.chunk_map(part[at:at + chunk]) for at in range(0, len(part), chunk)]
            while len(maps) > 1:
                odd = maps[len(maps) & ~1:]
                maps = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
            total += self._open(maps[0].head) + maps[0].count + self._open(maps[0].tail or "")
        return total


@lru_cache(maxsize=1)
def counter(data: bytes) -> Counter:
    return Counter(data)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text; null counts as an empty text,
    which has none.  Added tokens' strings in a text count as one each."""
    data = spark.sparkContext.broadcast(bpe.read_file(tokenizer_file))

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        count = counter(data.value).count
        return pd.Series([count(t or "") for t in texts], dtype="int64")

    return counts(text)
