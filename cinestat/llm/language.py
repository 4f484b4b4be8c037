"""Language identification by cross-parsing.

A text is cut, word by word, into the longest phrases that occur in words of
a language's sample; the language whose sample needs the fewest phrases
explains the text best.  A suffix automaton of the sample's distinct words
finds each longest match in one step per letter.  Samples of different sizes
are made comparable by what naming a phrase in them costs: the logarithm of
the sample's length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
PART = 2 << 20  # characters of text handled at once
LONG = 64  # letters beyond which a word is parsed by itself


def suffix_automaton(words: list[str]) -> dict[int, int]:
    """Transitions ``state << 21 | character -> state`` of the smallest
    automaton found by adding each word to a common suffix automaton; from
    state 0 it reads exactly the substrings of the words."""
    moves: list[dict[str, int]] = [{}]
    link, length = [-1], [0]

    def clone_for(state: int, letter: str) -> int:
        """The state for the text of ``state`` and ``letter``, split off its
        longer texts if it shares a state with them."""
        target = moves[state][letter]
        if length[target] == length[state] + 1:
            return target
        copy = len(moves)
        moves.append(dict(moves[target]))
        link.append(link[target])
        length.append(length[state] + 1)
        link[target] = copy
        while state >= 0 and moves[state].get(letter) == target:
            moves[state][letter] = copy
            state = link[state]
        return copy

    for word in words:
        last = 0
        for letter in word:
            if letter in moves[last]:
                last = clone_for(last, letter)
                continue
            new = len(moves)
            moves.append({})
            link.append(0)
            length.append(length[last] + 1)
            state = last
            while state >= 0 and letter not in moves[state]:
                moves[state][letter] = new
                state = link[state]
            if state >= 0:
                link[new] = clone_for(state, letter)
            last = new
    return {state << 21 | ord(letter): to for state, row in enumerate(moves) for letter, to in row.items()}


def phrases(word: str, moves: dict[int, int]) -> int:
    """Into how many longest matches ``word`` is cut; a letter the sample
    lacks is a phrase of its own."""
    count = state = 0
    for letter in map(ord, word):
        after = moves.get(state << 21 | letter)
        if after is None:
            count += state > 0
            after = moves.get(letter, 0)
            count += after == 0
        state = after
    return count + (state > 0)


class Parser:
    """Counts the phrases of many words at once, letter by letter."""

    def __init__(self, moves: dict[int, int]):
        self.moves = moves
        self.keys = np.array(sorted(moves), np.int64)
        self.targets = np.array([moves[key] for key in self.keys.tolist()], np.int64)

    def _after(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The states reached, 0 where there is no transition."""
        wanted = states << 21 | letters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.targets[at], 0)

    def counts(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``phrases`` of each word; the longest words come first."""
        count, state = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for k in range(int(sizes.max(initial=0))):
            open_ = int(np.searchsorted(-sizes, -k))  # words with a letter at k
            here = letters[starts[:open_] + k]
            after = self._after(state[:open_], here)
            cut = np.flatnonzero(after == 0)
            again = self._after(np.zeros(len(cut), np.int64), here[cut])
            count[cut] += (state[cut] > 0).astype(np.int64) + (again == 0)
            after[cut] = again
            state[:open_] = after
        return count + (state > 0)


class LanguageModel:
    """One suffix automaton per language, over (text, language) samples."""

    def __init__(self, samples: list[tuple[str, str]]):
        words: dict[str, set[str]] = defaultdict(set)
        for text, language in samples:
            words[language].update(LETTERS.findall(text.lower()))
        words = {language: found for language, found in words.items() if found}
        self.languages = sorted(words)
        self.parsers = [Parser(suffix_automaton([f" {w} " for w in sorted(words[x])])) for x in self.languages]
        self.cost = [math.log2(2 + sum(map(len, words[x]))) for x in self.languages]

    def _phrases(self, words: list[str]) -> np.ndarray:
        """The phrase counts of each word, a column for each language."""
        counts = np.zeros((len(words), len(self.languages)), np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        long = int((sizes > LONG).sum())
        for k in order[:long].tolist():
            counts[k] = [phrases(f" {words[k]} ", parser.moves) for parser in self.parsers]
        order = order[long:]
        letters = np.frombuffer("".join([f" {words[k]} " for k in order.tolist()]).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = sizes[order] + 2
        for column, parser in enumerate(self.parsers):
            counts[order, column] = parser.counts(letters, np.cumsum(sizes) - sizes, sizes)
        return counts

    def predict(self, text: str | None) -> tuple[str, float]:
        """``predict_all`` of one text."""
        return self.predict_all([text])[0]

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and how far ahead it is of the next: 0
        for a tie, 1 at most.  Ties go to the name that sorts first.

        Marks and digits tell no language.  Each distinct word is parsed once.
        """
        found = [LETTERS.findall(text.lower()) if text and self.languages else [] for text in texts]
        codes, words = pd.factorize(np.array([word for own in found for word in own], object))
        sums = np.zeros((len(codes) + 1, len(self.languages)), np.int64)
        np.cumsum(self._phrases(list(words))[codes], axis=0, out=sums[1:])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(sizes)
        totals = sums[ends] - sums[ends - sizes]
        return [self._closest(total) if own else (UNKNOWN, 0.0) for own, total in zip(found, totals.tolist())]

    def _closest(self, total: list[int]) -> tuple[str, float]:
        costs = [count * cost for count, cost in zip(total, self.cost)]
        best = min(costs)
        second = min([c for k, c in enumerate(costs) if k != costs.index(best)], default=best * 2)
        return self.languages[costs.index(best)], 1 - best / second


def in_parts(texts: pd.Series) -> Iterator[list[str | None]]:
    """Runs of whole texts of about ``PART`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= PART:
            yield part
            part, size = [], 0
    yield part


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text.

    Null, empty and letterless texts are ``und`` with score 0, as is every
    text if the model was given no samples.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [row for part in in_parts(texts) if part for row in shared.value.predict_all(part)]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)
