"""Finding credentials in text, with a random forest against false alarms.

Whatever follows a credential's name and ``=`` or ``:`` is a candidate, at any
length and of any characters: the whole quoted value, or all up to the next
space.  Elsewhere any run of 12 or more key-like characters with a digit, and
any of 16 or more capitals, is one.  Most
are harmless: numbers, checksums, addresses, names of files.  A forest of
decision trees tells them apart by length, changes between kinds of
characters, how much of the candidate ordinary syllables cover, whether it is
part of a path or address, and the words around it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_RUN = r"[A-Za-z0-9_+/\-]"
CANDIDATE = re.compile(rf"(?<!{_RUN})[A-Za-z_+/\-]*+\d{_RUN}*=*|(?<!{_RUN})[A-Z]{{16,}}(?!{_RUN})")
LEAST = 12
NAMES = re.compile(r"(?i)(?:passw(?:or)?d|pwd|secret|token|credential|api_?key|access_?key|auth|bearer|private)")
SETS = re.compile(r"(?:=>|:=|[=:])[ \t]*+(?:(?i:bearer|basic) +)?")
NAMED = re.compile(rf"{NAMES.pattern}[\w\-]*[\"'`\])]*[ \t]*$")
QUOTED = re.compile(r"""(["'`])((?:\\.|(?!\1)[^\\\n])++)\1""")
UNSPACED = re.compile(r"""["'`]?(\S+)""")
# What stands where a value would: settings, types, references to a value kept elsewhere, and calls.
STAND_IN = re.compile(r"(?i)(?:null|none|nil|true|false|yes|no|on|off|string|str|int|text|password|required|optional|undefined|"
                      r"\*+|x{3,}|\.{3}|<.*|\$.*|\{.*|%.*|\[.*|[\w.]+[(\[].*)$")
HARMLESS = re.compile(r"(?i)(?:commit|sha\d*|md5|checksum|digest|hash|uuid|isbn|card|order|phone|tel|version|build|id)\b")
# Frequent letter pairs of European languages.
SYLLABLES = set("th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi "
                "ri ro ic ne ea ra ce li ch ll be ma si om ur qu ei ie un el la os".split())
FEATURES = 19

Finding = tuple[str, str, str]  # text before, candidate, text after


def features(before: str, found: str, after: str) -> list[float]:
    """Numbers that describe a candidate and its neighbourhood."""
    size = len(found)
    kinds = ["d" if c.isdigit() else "U" if c.isupper() else "l" if c.islower() else "-" for c in found]
    letters = sum(k in "Ul" for k in kinds)
    lower = found.lower()
    covered = sum(lower[k:k + 2] in SYLLABLES for k in range(size - 1))
    counts = np.array([found.count(c) for c in set(found)]) / size
    near = before[-24:]
    return [size, sum(a != b for a, b in zip(kinds, kinds[1:])) / size, kinds.count("d") / size, kinds.count("U") / size,
            kinds.count("-") / size, covered / max(1, letters), float(-(counts * np.log2(counts)).sum()),
            float(all(c in string.hexdigits for c in found)), float(bool(NAMES.search(near + " " + found[:12]))),
            float(bool(HARMLESS.search(near))), float(near.rstrip(" \"'")[-1:] in ("=", ":")),
            float(near[-1:] in (".", "/", "@", "\\") or near[-3:] == "://" or after[:1] in (".", "@") and after[1:2].isalnum()),
            float(found.count("/") + found.count("-") >= 3), float(found[:4].isupper() and found[:4].isalpha()),
            float(near[-1:] in ("\"", "'", "`")), float(near[-1:] in ("=", ":")), float(bool(re.search(r"(?i)passw|pwd", near))),
            float(found.count(" ")), float(bool(STAND_IN.match(found)))]


class Forest:
    """Decision trees on random rows and features, as arrays of nodes."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 9, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            nodes: list[list[float]] = []
            rows = draw.integers(0, len(x), len(x)) if len(x) else np.zeros(0, int)
            self._grow(x, y, rows, depth, draw, nodes)
            self.trees.append(np.array(nodes))

    def _grow(self, x, y, rows, depth, draw, nodes) -> int:
        """Adds a node [feature or -1, threshold, left, right, share of 1]."""
        here, share = len(nodes), float(y[rows].mean()) if len(rows) else 0.0
        nodes.append([-1, 0, 0, 0, share])
        if depth == 0 or len(rows) < 4 or share in (0, 1):
            return here
        best = (np.inf, -1, 0.0)
        for feature in draw.choice(x.shape[1], max(1, int(x.shape[1] ** 0.5) + 1), replace=False):
            order = rows[np.argsort(x[rows, feature], kind="stable")]
            values, ones = x[order, feature], np.cumsum(y[order])
            left = np.arange(1, len(order))
            right = len(order) - left
            impurity = ones[:-1] * (1 - ones[:-1] / left) + (ones[-1] - ones[:-1]) * (1 - (ones[-1] - ones[:-1]) / right)
            impurity[values[1:] == values[:-1]] = np.inf
            k = int(np.argmin(impurity))
            best = min(best, (float(impurity[k]), int(feature), float(values[k] + values[k + 1]) / 2))
        if best[0] < np.inf:
            low = x[rows, best[1]] <= best[2]
            sides = [self._grow(x, y, part, depth - 1, draw, nodes) for part in (rows[low], rows[~low])]
            nodes[here] = [best[1], best[2], *sides, share]
        return here

    def predict(self, x: np.ndarray) -> np.ndarray:
        """For each row, the mean share of true findings in its leaves."""
        total = np.zeros(len(x))
        for nodes in self.trees:
            at = np.zeros(len(x), int)
            while (inner := nodes[at, 0] >= 0).any():
                feature = np.maximum(nodes[at, 0], 0).astype(int)
                low = x[np.arange(len(x)), feature] <= nodes[at, 1]
                at = np.where(inner, np.where(low, nodes[at, 2], nodes[at, 3]), at).astype(int)
            total += nodes[at, 4]
        return total / max(1, len(self.trees))


def train(findings: Sequence[tuple[Finding, int]]) -> Forest:
    """A forest fitted to reviewed findings, 1 for a real credential."""
    x = np.array([features(*finding) for finding, _ in findings]).reshape(-1, FEATURES)
    return Forest(x, np.array([label for _, label in findings], float))


def reviewed_findings(count: int = 3000, seed: int = 1) -> list[tuple[Finding, int]]:
    """Labelled findings to start from, all invented: credentials in the
    formats that services issue, and the look-alikes that reviews reject.

    They stand in for a team's own reviewed findings, which ``train`` takes
    in the same form.
    """
    draw = np.random.default_rng(seed)
    some = lambda letters, n: "".join(draw.choice(list(letters), int(n)))
    pick = lambda *options: str(draw.choice(options))
    mixed, upper = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    hexed = lambda n: some("0123456789abcdef", n)
    word = lambda: "".join(draw.choice(sorted(SYLLABLES), draw.integers(1, 5)))
    number = lambda n: some(string.digits, n)
    passwords, keys = ("password", "passwd", "pwd", "db_password"), ("token", "api_key", "secret", "auth", "client_secret")
    signs = "!@#$%&*-_.?"

    def chosen() -> str:
        """A password as people make them up: words, digits and signs."""
        letters = list(pick(word() + word(), some(mixed, draw.integers(2, 10))))
        for _ in range(draw.integers(0, 4)):
            letters.insert(draw.integers(0, len(letters) + 1), some(signs, 1))
        made = "".join(letters)
        return made.capitalize() if draw.integers(0, 2) else made + number(draw.integers(1, 5))

    real = [
        lambda: (pick("token", "api_key", "secret", "auth") + pick(" = \"", "=", ": ", "=\""), hexed(pick(32, 40, 64))),
        lambda: ("", pick("password", "passwd", "pwd", "secret") + "=" + pick(hexed(18), some(mixed, 14))),
        lambda: (pick("", "key ", "aws "), pick("AKIA", "ASIA") + some(upper, 16)),
        lambda: (pick("", "token "), pick("ghp_", "sk_live_", "xoxb-") + some(mixed, 36)),
        lambda: (pick("secret_access_key = ", "bearer ", "private key: "), some(mixed + "+/", 40)),
        lambda: (pick(*passwords) + pick("=", ": ", " = ", "=\"", ": \"", " = '"), chosen()),
        lambda: (pick(*passwords) + pick("=", "=\"", ": \"", " = '"), word() + word() + word()),
        lambda: (pick(*keys) + pick("=", " = \"", "=\"", ": \"", ": '"), some(pick(mixed, string.ascii_lowercase), draw.integers(12, 40))),
    ]
    false = [
        lambda: (pick("", "card ", "order "), number(draw.integers(12, 20))),
        lambda: (pick("commit ", "sha1 ", "md5 ", "checksum: ", "see "), hexed(pick(32, 40, 64))),
        lambda: (pick("", "id ", "uuid="), "-".join(hexed(n) for n in (8, 4, 4, 4, 12))),
        lambda: (pick("https://", "/usr/", "see /"), "/".join(word() for _ in range(4)) + "/" + word() + number(2)),
        lambda: (pick("", "in "), word() + word() + word() + number(draw.integers(1, 5))),
        lambda: (pick("from ", "on "), "-".join((number(4), number(2), number(2))) + pick("", "T" + number(6))),
        lambda: (pick("", "tel "), "+" + number(2) + "-" + number(3) + "-" + number(7)),
        lambda: ("", "".join(word() for _ in range(5)).upper() + pick("", number(2))),
        lambda: (pick(*passwords, *keys) + pick(": ", " = "), word() + word()),
        lambda: (pick(*keys) + pick(": \"", " = \""), " ".join(word() for _ in range(draw.integers(2, 9)))),
        lambda: (pick(*passwords, *keys) + pick("=", ": ", " = ", ": \""), pick(
            "null", "none", "true", "false", "string", "required", "optional", "********", "xxxx", "...", f"<{word()}>",
            f"${{{word().upper()}}}", f"${word().upper()}", f"{{{{{word()}}}}}", f"{word()}_{word()}({word()})", f"os.environ['{word()}']")),
        lambda: (pick("tokens", "max_tokens", "token_count", "auth_id") + pick("=", ": ", " = "), number(draw.integers(1, 6))),
    ]
    found = []
    for k in range(count):
        label = k % 2
        lead, candidate = (real if label else false)[draw.integers(len(real if label else false))]()
        if label and not lead and "=" in candidate:  # the scan's candidate starts after the name
            name, candidate = candidate.split("=", 1)
            lead = name + "="
        if len(candidate) >= LEAST or NAMES.search(lead):
            found.append(((f"{word()} {word()} {lead}", candidate, pick("\"", " ", ".", "\n", ",") + word()), label))
    return found


def named_values(text: str) -> list[tuple[int, int]]:
    """Where the values after credentials' names begin and end.  A value
    without quotes also ends where the next name begins."""
    heads = []
    for sets in SETS.finditer(text):
        name = NAMED.search(text, max(0, sets.start() - 64), sets.start())
        if name:
            heads.append((name.start(), sets.end()))
    found = []
    for (_, at), (following, _) in zip(heads, [*heads[1:], (len(text), 0)]):
        value = QUOTED.match(text, at)
        if value:
            found.append(value.span(2))
        elif value := UNSPACED.match(text, at, max(at, following)):
            size = len(value[1].rstrip("\"'`,;.)&"))
            if size:
                found.append((value.start(1), value.start(1) + size))
    return found


def scan(text: str | None, forest: Forest, threshold: float = 0.5) -> list[tuple[int, int, float]]:
    """(start, length, score) of each credential in a whole text."""
    runs = [m.span() for m in CANDIDATE.finditer(text or "") if m.end() - m.start() >= LEAST]
    spots = sorted({*runs, *named_values(text or "")})
    if not spots:
        return []
    x = np.array([features(text[max(0, a - 40):a], text[a:b], text[b:b + 40]) for a, b in spots])
    found: list[tuple[int, int, float]] = []
    for (a, b), score in zip(spots, forest.predict(x).tolist()):
        if score < threshold:
            continue
        if found and a < sum(found[-1][:2]):  # part of one credential
            start, size, other = found.pop()
            a, b, score = start, max(b, start + size), max(score, other)
        found.append((a, b - a, score))
    return found


def secrets(spark: SparkSession, text: Column, forest: Forest) -> Column:
    """A struct of ``found``, the credentials with their places (from 0, in
    characters), and ``clean``, the text with each replaced by ``<secret>``.

    A null text has none and stays null.
    """
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("found array<struct<start int, length int, score double>>, clean string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found, clean = [], []
        for text in texts:
            spots = scan(text, shared.value)
            found.append([{"start": a, "length": n, "score": s} for a, n, s in spots])
            for a, n, _ in reversed(spots):
                text = f"{text[:a]}<secret>{text[a + n:]}"
            clean.append(text)
        return pd.DataFrame({"found": found, "clean": clean})

    return find(text)
