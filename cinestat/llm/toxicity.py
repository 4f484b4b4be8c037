"""Toxicity scores from a small bidirectional recurrent network.

Each word enters as the sum of a hashed word vector and the mean of its
hashed letter-triple vectors.  A gated recurrent layer reads a window of
words in both directions, attention pools its states, and a logistic unit
gives the window's score; a text scores as its worst window.  Windows overlap
and cover the whole text.  The network is trained here, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WINDOW, OVERLAP = 64, 16
HASHED = 1 << 14
WIDTH, HIDDEN = 12, 8
BLOCK = 2048  # windows scored at once
PART = 1 << 19  # characters hashed at once

_LETTERS = np.array([chr(c).isalnum() for c in range(1 << 16)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The words of some texts: ``of`` gives each occurrence its distinct
    word, ``ends`` the number of occurrences up to each text's end;
    ``hashed`` and ``triples`` describe the distinct words."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("\n".join([*texts, ""]).lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        letters = (codes >= 1 << 16) | _LETTERS[np.minimum(codes, (1 << 16) - 1)]
        edges = np.flatnonzero(np.diff(letters, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        # A text's length may change in lower case, so its end is found by its line break count.
        breaks = np.cumsum([t.count("\n") + 1 for t in texts])
        self.ends = np.searchsorted(starts, np.flatnonzero(codes == 10)[breaks - 1]) if len(texts) else breaks
        with np.errstate(over="ignore"):
            mixed = (codes.astype(np.uint64) + np.uint64(77)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
            powers = np.cumprod(np.full(256, 0xD1342543DE82EF95, np.uint64))[place & 255]
            sums = np.append(np.uint64(0), np.cumsum(mixed * powers))
            whole = sums[stops] - sums[starts]
            _, first, self.of = np.unique(whole, return_index=True, return_inverse=True)
            self.hashed = (whole[first] >> np.uint64(40)).astype(np.int64) % HASHED
            # The triples around each letter, the word's borders included.
            length = stops[first] - starts[first]
            self.begins = np.append(0, np.cumsum(length))
            at = np.arange(self.begins[-1]) - np.repeat(self.begins[:-1], length) + np.repeat(starts[first], length)
            # Every word is followed by some character, a line break at least; the first one has none before it.
            around = (np.where(letters[at - 1] & (at > 0), mixed[at - 1], np.uint64(1)) * np.uint64(3) + mixed[at] * np.uint64(5)
                      + np.where(letters[at + 1], mixed[at + 1], np.uint64(1)) * np.uint64(7))
            self.triples = ((around * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(40)).astype(np.int64) % HASHED

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Windows as word numbers (-1: past the end), and the text of each;
        a text without words has none."""
        begin = np.append(0, self.ends[:-1])
        size = self.ends - begin
        count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // (WINDOW - OVERLAP))), 0)
        text = np.repeat(np.arange(len(size)), count)
        step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        places = (begin[text] + step * (WINDOW - OVERLAP))[:, None] + np.arange(WINDOW)
        inside = places < self.ends[text][:, None]
        return np.where(inside, np.append(self.of, 0)[np.minimum(places, len(self.of))], -1), text

    @staticmethod
    def together(parts: list[Words]) -> Words:
        """The distinct words of all parts, each part's after those before."""
        whole = object.__new__(Words)
        whole.hashed = np.concatenate([p.hashed for p in parts])
        whole.triples = np.concatenate([p.triples for p in parts])
        whole.begins = np.append(0, np.cumsum(np.concatenate([np.diff(p.begins) for p in parts])))
        return whole

    def only(self, windows: np.ndarray) -> tuple[Words, np.ndarray]:
        """The distinct words of some windows, and the windows by their numbers."""
        kept, numbers = np.unique(windows, return_inverse=True)
        numbers = numbers.reshape(windows.shape) - (kept[0] < 0)
        kept = kept[kept >= 0]
        part = object.__new__(Words)
        length = np.diff(self.begins)[kept]
        part.hashed, part.begins = self.hashed[kept], np.append(0, np.cumsum(length))
        part.triples = self.triples[np.arange(part.begins[-1]) + np.repeat(self.begins[kept] - part.begins[:-1], length)]
        return part, numbers


def in_parts(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts of about ``PART`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= PART:
            yield part
            part, size = [], 0
    if part:
        yield part


def all_windows(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of many texts, their windows and the text of each; texts are
    hashed in parts, which bounds the memory that takes."""
    parts, windows, owners, words, begin = [], [], [], 0, 0
    for part in in_parts(texts):
        found = Words(part)
        own, text = found.windows()
        parts.append(found)
        windows.append(np.where(own >= 0, own + words, -1).astype(np.int32))
        owners.append(text + begin)
        found.of = found.ends = None  # one entry for each occurrence, not needed any more
        words += len(found.hashed)
        begin += len(part)
    return Words.together(parts), np.concatenate(windows), np.concatenate(owners)


class Network:
    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = lambda *s, scale=0.3: draw.normal(0, scale, s).astype(np.float32)
        self.p = {"word": shape(HASHED, WIDTH, scale=0.1), "triple": shape(HASHED, WIDTH, scale=0.3),
                  "in": shape(2, WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32),
                  "state": shape(2, HIDDEN, 3 * HIDDEN), "look": shape(2 * HIDDEN),
                  "out": shape(2 * HIDDEN), "base": np.zeros(1, np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """A vector for each distinct word."""
        lengths = np.diff(words.begins)
        if not len(lengths):
            return np.zeros((0, WIDTH), np.float32)
        return (np.add.reduceat(self.p["triple"][words.triples], words.begins[:-1]) / lengths[:, None]
                + self.p["word"][words.hashed]).astype(np.float32)

    def forward(self, vectors: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """A logit for each window; ``trace`` gets what ``backward`` needs."""
        n, p = len(windows), self.p
        states = np.zeros((2, WINDOW, n, HIDDEN), np.float32)
        for way in (0, 1):
            table = np.vstack([vectors @ p["in"][way] + p["bias"][way], np.zeros((1, 3 * HIDDEN), np.float32)])
            h = np.zeros((n, HIDDEN), np.float32)
            for t in range(WINDOW)[::1 - 2 * way]:
                there = (windows[:, t] >= 0)[:, None]
                x, u = table[windows[:, t]], h @ p["state"][way]
                gates = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
                if trace is not None:
                    trace.append((way, t, h, u[:, 2 * HIDDEN:], z, r, new))
                h = states[way, t] = np.where(there, new + z * (h - new), h)
        both = np.concatenate([states[0], states[1]], -1)
        look = np.where(windows.T >= 0, both @ p["look"], -1e9)
        weight = np.exp(look - look.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        if trace is not None:
            trace.append((both, weight, pooled))
        return pooled @ p["out"] + p["base"][0]

    def backward(self, words: Words, vectors: np.ndarray, windows: np.ndarray, trace: list, error: np.ndarray) -> dict:
        """Gradients of the loss, given its gradient by logit."""
        p, (both, weight, pooled) = self.p, trace.pop()
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["base"][0] = pooled.T @ error, error.sum()
        to_pool = error[:, None] * p["out"]
        to_weight = np.einsum("tnh,nh->tn", both, to_pool)
        to_look = weight * (to_weight - (weight * to_weight).sum(0))
        g["look"] = np.einsum("tn,tnh->h", to_look, both)
        to_both = weight[:, :, None] * to_pool + to_look[:, :, None] * p["look"]
        to_vectors = np.zeros_like(vectors)
        back = np.zeros((len(windows), HIDDEN), np.float32)
        for way, t, h, u, z, r, new in reversed(trace):
            if t == (0 if way else WINDOW - 1):
                back = np.zeros_like(back)
            there = (windows[:, t] >= 0)[:, None]
            total = back + to_both[t, :, way * HIDDEN:(way + 1) * HIDDEN]
            live = np.where(there, total, 0)
            d_new = live * (1 - z) * (1 - new * new)
            d_gates = np.hstack([live * (h - new) * z * (1 - z), d_new * u * r * (1 - r), d_new])
            to_state = np.hstack([d_gates[:, :2 * HIDDEN], d_new * r])
            g["state"][way] += h.T @ to_state
            back = np.where(there, live * z, total) + to_state @ p["state"][way].T
            seen = windows[:, t][there[:, 0]]
            inward = d_gates[there[:, 0]]
            g["in"][way] += vectors[seen].T @ inward
            g["bias"][way] += inward.sum(0)
            np.add.at(to_vectors, seen, inward @ p["in"][way].T)
        np.add.at(g["word"], words.hashed, to_vectors)
        lengths = np.diff(words.begins)
        np.add.at(g["triple"], words.triples, np.repeat(to_vectors / lengths[:, None], lengths, axis=0))
        return g

    def score(self, texts: list[str]) -> np.ndarray:
        """Each text's highest window score; 0 for a text without words."""
        words = Words(texts)
        windows, text = words.windows()
        vectors = self.inputs(words)
        logits = np.full(len(texts), -np.inf)
        for at in range(0, len(windows), BLOCK):
            np.maximum.at(logits, text[at:at + BLOCK], self.forward(vectors, windows[at:at + BLOCK]))
        return sigmoid(logits)


def train(samples: list[tuple[str, int]], steps: int = 240, batch: int = 256, seed: int = 7) -> Network:
    """A network fitted to whole texts labelled 1 (toxic) or 0.

    A toxic text need not be toxic throughout: after a first quarter of the
    steps each text's worst window, by the network so far, stands for it.  With
    only one label among the texts that have words, or none, every score
    follows that label.
    """
    net = Network(seed)
    words, windows, text = all_windows([t for t, _ in samples]) if samples else (None, [], [])
    y = np.array([int(label) for _, label in samples])[text] if samples else np.zeros(0)
    if len(set(y.tolist())) < 2:
        net.p["out"][:] = 0
        net.p["base"][0] = 4.0 if y.any() else -4.0
        return net
    draw = np.random.default_rng(seed)
    pools = [np.flatnonzero(y == 0), np.flatnonzero(y == 1)]
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    for step in range(1, steps + 1):
        if step % (steps // 4) == 0:
            pools = [_worst(net, words, windows, text, np.flatnonzero(y == label)) for label in (0, 1)]
        chosen = np.concatenate([draw.choice(pool, batch // 2) for pool in pools])
        part, seen = words.only(windows[chosen])
        vectors, trace = net.inputs(part), []
        logits = net.forward(vectors, seen, trace)
        error = ((sigmoid(logits) - y[chosen]) / batch).astype(np.float32)
        rate = 0.02 * min(1, 2 - 2 * step / (steps + 1))
        for name, gradient in net.backward(part, vectors, seen, trace, error).items():
            mean, square = moment[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            net.p[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return net


def _worst(net: Network, words: Words, windows: np.ndarray, text: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """The highest-scoring window of each text that has windows in ``pool``."""
    vectors = net.inputs(words)
    logits = np.concatenate([net.forward(vectors, windows[pool[at:at + BLOCK]]) for at in range(0, len(pool), BLOCK)])
    order = np.lexsort((-logits, text[pool]))
    return pool[order][np.unique(text[pool][order], return_index=True)[1]]


def toxicity(spark: SparkSession, text: Column, network: Network) -> Column:
    """The score of each whole text, from 0 to 1; null and wordless texts
    score 0."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *map(shared.value.score, in_parts([t or "" for t in texts]))]))

    return scores(text)
