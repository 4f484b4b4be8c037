"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one possible last token: the token that
ends there and stays apart from the last token of the prefix before it.  An
automaton over the vocabulary lists the tokens ending at each byte, the
merge order tells which pairs stay apart, and the stored last tokens lead
back through the word to its ids.  The work is linear in the word's length,
so a text without a single space costs no more per byte than prose.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import bpe

RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PrefixEncoder:
    def __init__(self, vocabulary: bpe.Vocabulary):
        self.vocabulary = vocabulary
        self.endings = ahocorasick.Automaton()
        for token, number in vocabulary.ids.items():
            if number in vocabulary.reachable:
                self.endings.add_word(token.decode("latin-1"), (len(token), number))
        self.endings.make_automaton()

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one pretoken, by last tokens of all its prefixes."""
        number = self.vocabulary.ids.get(word)
        if number in self.vocabulary.reachable:
            return [number]
        last, starts = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        apart = self.vocabulary.apart
        done = 0
        for end, (length, number) in self.endings.iter(word.decode("latin-1")):
            if end >= done:  # else this prefix has its last token
                before = last[end + 1 - length]
                if before < 0 or apart[before << 32 | number]:
                    done = end + 1
                    last[done], starts[done] = number, done - length
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        return [i for unit in bpe.pretokens(piece) for i in self.encode_word(unit.encode())]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, added tokens' strings included."""
        ids: list[int] = []
        for part, special in self.vocabulary.sections(text):
            first, *rest = bpe.words(part)
            ids += self.encode_piece(first)
            for word in rest:
                ids += self.encode_piece(" " + word)
            if special is not None:
                ids.append(special)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.vocabulary.token.__getitem__, ids)).decode(errors="replace")


class Digester:
    """Token count and digests of ids and decoded text, word by word.

    A word's ids, written as text, and the bytes its ids decode to are kept
    for the words seen lately.
    """

    def __init__(self, data: bytes):
        self.encoder = PrefixEncoder(bpe.vocabulary(data))
        self.memo = bpe.Memo(lambda word: self._of(" " + word), 500_000)

    def _of(self, piece: str) -> tuple[str, bytes]:
        ids = self.encoder.encode_piece(piece)
        return repr(ids)[1:-1], b"".join([self.encoder.vocabulary.token[i] for i in ids])

    def digest(self, text: str) -> tuple[int, str, str]:
        found = []
        for part, special in self.encoder.vocabulary.sections(text):
            first, *rest = bpe.words(part)
            if first:
                found.append(self._of(first))
            found += map(self.memo.__getitem__, rest)
            if special is not None:
                found.append((str(special), self.encoder.vocabulary.token[special]))
        if not found:
            return 0, _sha(b""), _sha(b"")
        ids = ",".join([word[0] for word in found]).replace(" ", "")
        decoded = b"".join([word[1] for word in found]).decode(errors="replace")
        return ids.count(",") + 1, _sha(ids.encode()), _sha(decoded.encode())


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@lru_cache(maxsize=1)
def digester(data: bytes) -> Digester:
    return Digester(data)


def token_digests(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """A struct of a text's token count, the SHA-256 of its ids (decimal,
    joined by commas) and the SHA-256 of the text its ids decode to.

    Null counts as an empty text, which has no tokens.  Texts are read whole;
    added tokens' strings in a text are those tokens.
    """
    data = spark.sparkContext.broadcast(bpe.read_file(tokenizer_file))

    @F.pandas_udf(RESULT)
    def digests(texts: pd.Series) -> pd.DataFrame:
        digest = digester(data.value).digest
        return pd.DataFrame([digest(t or "") for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
