"""A byte-level BPE vocabulary and what can be told from its merge order.

``Vocabulary`` reads a tokenizer file once on Spark's driver; its parts are
plain containers, so a broadcast of the file's bytes (a few MB at most, and
independent of the corpus) is all a task needs.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import regex

NEVER = 1 << 60

# A space that starts a new word: whatever precedes it, a word begins there.
# The four separators \x1c-\x1f count as text, not as white space.
_WORD_START = re.compile(r" (?=[^\s]|[\x1c-\x1f])")
_SPACE_RUN = re.compile(r" (?:\s|\Z)|[\x1c-\x1f]")
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    rest = (b for b in range(256) if b not in set(plain))
    letters.update((chr(256 + i), b) for i, b in enumerate(rest))
    return letters


class Vocabulary:
    """Tokens, ids and merge ranks of one byte-level BPE tokenizer file.

    ``ids`` maps a token's bytes to its id, ``parts`` a merged token to the
    two tokens it was merged from, ``rank`` to the position of that merge
    (bytes: -1), ``merges`` a pair of ids to the rank of merging them.
    ``special`` maps the added tokens' text to their ids.
    """

    def __init__(self, data: bytes):
        spec = json.loads(data)
        letters = byte_letters()
        raw = lambda token: bytes(map(letters.__getitem__, token))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.token = {i: t for t, i in self.ids.items()}
        self.token.update((i, t.encode()) for t, i in self.special.items())
        self.rank = {i: -1 for t, i in self.ids.items() if len(t) == 1}
        self.parts, self.merges = {}, {}
        for at, pair in enumerate(spec["model"]["merges"]):
            left, right = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            self.merges.setdefault((a, b), at)
            if whole not in self.rank:
                self.rank[whole], self.parts[whole] = at, (a, b)
        # A token whose own bytes are merged otherwise never comes out of the encoder.
        self.reachable = {t for t, r in self.rank.items() if r < 0}
        for whole, (a, b) in sorted(self.parts.items(), key=lambda item: self.rank[item[0]]):
            if a in self.reachable and b in self.reachable and self.crossing(a, b) == self.rank[whole]:
                self.reachable.add(whole)
        self.apart = Apart(self)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def crossing(self, left: int, right: int) -> int:
        """The rank of the first merge across the border of two neighbouring
        tokens, ``NEVER`` if they stay apart.

        Both tokens grow towards their final form as merges run in rank
        order; the two tokens touching the border at any time would merge if
        their pair's rank came before the next merge of either.
        """
        grown = lambda t, side: [t] if t not in self.parts else [*grown(self.parts[t][side], side), t]
        ends, starts = grown(left, 1), grown(right, 0)
        i = j = 0
        while True:
            until_left = self.rank[ends[i + 1]] if i + 1 < len(ends) else NEVER
            until_right = self.rank[starts[j + 1]] if j + 1 < len(starts) else NEVER
            pair = self.merges.get((ends[i], starts[j]), NEVER)
            # Of equal pairs the leftmost merges first.
            if pair < until_left and pair <= until_right and pair < NEVER:
                return pair
            if until_left == until_right == NEVER:
                return NEVER
            if until_left <= until_right:
                i += 1
            else:
                j += 1

    def sections(self, text: str) -> list[tuple[str, int | None]]:
        """The text between added tokens, each with the id of the added token
        after it (None at the end)."""
        if self._specials is None or not any(s in text for s in self.special):
            return [(text, None)]
        cut = self._specials.split(text)
        return [(part, self.special[cut[k + 1]] if k + 1 < len(cut) else None)
                for k, part in ((k, cut[k]) for k in range(0, len(cut), 2))]


class Apart(dict):
    """Whether two neighbouring tokens (``left << 32 | right``) are never
    merged across their border; tested pairs are kept, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: int) -> bool:
        if len(self) > 1_000_000:
            self.clear()
        found = self[pair] = self.vocabulary.crossing(pair >> 32, pair & 0xFFFFFFFF) == NEVER
        return found


@lru_cache(maxsize=2)
def vocabulary(data: bytes) -> Vocabulary:
    return Vocabulary(data)


def words(text: str) -> list[str]:
    """``text`` cut before every space that starts a word, without that space.

    Tokens never cross these cuts, so each piece but the first can be
    encoded on its own as a space and the piece.
    """
    return _WORD_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def pretokens(piece: str) -> list[str]:
    """The units of a piece of text that merges stay within."""
    return [piece] if (piece[1:] if piece[:1] == " " else piece).isalpha() else _SPLIT.findall(piece)


class Memo(dict):
    """What ``compute`` gives for each word, kept for the words seen lately.

    At most ``limit`` words of at most 64 characters are held, so memory is
    bounded whatever the corpus; dropping them only costs time.
    """

    def __init__(self, compute, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
