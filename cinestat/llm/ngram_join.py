"""Near-duplicate documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame

from cinestat.llm.set_links import similar_sets

_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z as a-z


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in UTF-8 ``data``, and where it starts;
    words lie between ASCII white space, ASCII letters in lower case."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    starts, stops = edges[::2], edges[1::2]
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(_LETTER[data] * _powers(size, _BASE)[:len(data)]))
    inverse = _powers(size, pow(_BASE, -1, 1 << 64))
    return _mixed((sums[stops] - sums[starts]) * inverse[starts]), starts


def ngram_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit hashes; a text with
    fewer words has its whole sequence as one, a text without words none."""
    parts = [(t or "").encode() for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts])
    hashes, starts = word_hashes(np.frombuffer(b"\n".join([*parts, b""]), np.uint8))
    last = np.searchsorted(starts, ends)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        grams[:len(hashes) - k] += hashes[k:] * np.uint64(2 * k + 0xBF58476D1CE4E5B9)
        grams = _mixed(grams)
    found, begin = [], 0
    for end in last.tolist():
        count = end - begin
        if count >= words:
            own = np.sort(grams[begin:end - words + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        elif count:
            whole = np.array([count], np.uint64)
            for at in range(begin, end):
                whole = _mixed(whole + hashes[at:at + 1])
            found.append(whole)
        else:
            found.append(np.zeros(0, np.uint64))
        begin = end
    return found


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, size, component)`` of each document: its number of distinct
    n-grams and the smallest id it reaches through documents whose n-grams
    agree to ``percent`` or more.  Null and wordless texts link with nothing."""
    return similar_sets(docs, partial(ngram_sets, words=words), percent, id_col=id_col, text_col=text_col)
