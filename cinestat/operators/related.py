"""Films related by the people who made them."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.operators.cleaning import clean_catalog
from cinestat.schema import DIRECTOR_JOB, NAME_SEPARATOR
from cinestat.session import share_package
from cinestat.sources.staging import stage

FREQUENT = 20_000  # films beyond which a person's films are walked through only if they can matter
BLOCK = 1 << 19  # films that one task searches at most
SHARES = 24  # groups of films that search side by side
FOUND = "id long, related_id long, shared_people int, shared_genres int"


def cast_and_directors() -> Column:
    """The distinct ids of a landed record's cast and directors."""
    directors = F.filter("credits.crew.id", lambda _, k: F.get(F.col("credits.crew.job"), k) == DIRECTOR_JOB)
    none = F.array().cast("array<bigint>")
    return F.array_compact(F.array_union(F.coalesce("credits.cast.id", none), F.coalesce(directors, none)))


def film_people(raw: DataFrame) -> DataFrame:
    """``id, people, genres`` of each catalogue film: the distinct ids of its
    cast and directors, and its distinct genre labels."""
    labels = F.split("genres", "\\Q" + NAME_SEPARATOR + "\\E")
    return (clean_catalog(raw.withColumn("people", cast_and_directors()), keep=("people",))
            .select("id", "people", F.array_remove(F.array_distinct(F.coalesce(labels, F.array().cast("array<string>"))), "").alias("genres")))


class Block:
    """Films to search, with the list of films of each person in them."""

    def __init__(self, films: pa.Table, n: int, frequent: int):
        films = films.sort_by("id")
        self.n, self.frequent, self.ids = n, frequent, films["id"].to_numpy()
        people = films["people"].combine_chunks()
        owners = np.repeat(np.arange(len(films), dtype=np.int32), pc.list_value_length(people).to_numpy())
        people = people.flatten().to_numpy()
        order = np.argsort(people, kind="stable")
        self.people, starts = np.unique(people[order], return_index=True)
        self.films, self.bounds = owners[order], [*starts.tolist(), len(order)]
        self.marks: dict[int, np.ndarray] = {}
        genres = films["genres"].combine_chunks().dictionary_encode()
        self.genres, self.sets = genres.indices.to_numpy(), len(genres.dictionary)
        self.having = defaultdict(list)  # the genre sets with each label
        for k, labels in enumerate(genres.dictionary.to_pylist()):
            for label in json.loads(labels):
                self.having[label].append(k)

    def known(self, people: np.ndarray) -> np.ndarray:
        """The places of ``people`` among those of the block, -1 for others."""
        at = np.minimum(np.searchsorted(self.people, people), len(self.people) - 1)
        return np.where(self.people[at] == people, at, -1)

    def common_genres(self, labels: list[str]) -> np.ndarray:
        """How many of ``labels`` each genre set of the block has."""
        common = np.zeros(self.sets, np.int64)
        for label in labels:
            if label in self.having:
                common[self.having[label]] += 1
        return common

    def _films(self, person: int) -> np.ndarray:
        return self.films[self.bounds[person]:self.bounds[person + 1]]

    def _has(self, person: int) -> np.ndarray:
        """For each film, whether it has ``person``."""
        if person not in self.marks:
            self.marks[person] = np.zeros(len(self.ids), bool)
            self.marks[person][self._films(person)] = True
        return self.marks[person]

    def _count(self, people: list[int], all_films: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Films with some of ``people``, and with how many.  Those with one
        are left out if more than ``n`` have several, unless ``all_films``."""
        met = np.sort(np.concatenate([self._films(p) for p in people] or [self.films[:0]]))
        new = met[1:] != met[:-1]
        if not all_films:
            found, more = np.unique(met[1:][~new], return_counts=True)
            if len(found) > self.n:
                return found, more + 1
        first = np.flatnonzero(np.concatenate([[True] * (len(met) > 0), new]))
        return met[first], np.diff(first, append=len(met))

    def closest(self, film: int, people: list[int], common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``n`` films for ``film``, with the people and genres shared.

        The long lists of frequent people are left out at first.  A film that
        is only in those shares no more people than there are such lists, so
        they are needed only if too few others share more than that.
        """
        often = [p for p in people if self.bounds[p + 1] - self.bounds[p] > self.frequent]
        found, shared = self._count([p for p in people if p not in often], all_films=bool(often))
        for person in often:
            shared = shared + self._has(person)[found]
        if often and np.count_nonzero(shared > len(often)) <= self.n:
            found, shared = self._count(people)
        other = self.ids[found] != film
        found, shared = found[other], shared[other]
        genres = common[self.genres[found]]
        score = shared * (len(self.having) + 1) + genres
        if len(score) > self.n:
            good = np.flatnonzero(score >= np.partition(score, -self.n)[-self.n])
            found, shared, genres, score = found[good], shared[good], genres[good], score[good]
        best = np.argsort(-score, kind="stable")[:self.n]  # films are in order of their ids
        return self.ids[found[best]], shared[best], genres[best]


def _search(films: pa.Table, block: Block) -> pa.Table:
    """The best films of ``block`` for each of ``films``, as ``FOUND``."""
    films = films.sort_by("genres")
    people = films["people"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(people).to_numpy()).tolist()
    people = block.known(people.flatten().to_numpy())
    columns, sizes, labels, start = [], [], None, 0
    for film, genres, end in zip(films["id"].to_pylist(), films["genres"].to_pylist(), ends):
        if genres != labels:
            labels, common = genres, block.common_genres(json.loads(genres))
        own = people[start:end]
        columns.append(block.closest(film, own[own >= 0].tolist(), common))
        sizes.append(len(columns[-1][0]))
        start = end
    related, shared, genres = map(np.concatenate, zip(*columns))
    return pa.table({"id": np.repeat(films["id"].to_numpy(), sizes), "related_id": related,
                     "shared_people": shared.astype(np.int32), "shared_genres": genres.astype(np.int32)})


def related_films(films: DataFrame, n: int = 10, frequent: int = FREQUENT, block: int = BLOCK) -> DataFrame:
    """``id, position, related_id, shared_people, shared_genres``: the ``n``
    films that share most people with each film, then most genres, then with
    the smallest ids.

    ``films`` is what ``film_people`` returns.  Pairs of films are far more
    than films, so they never become rows: the films are dealt out into blocks
    of about ``block``, every film is searched for in each block, and only its
    best ``n`` there come back.  See ``Block.closest`` for ``frequent``.
    """
    share_package(films.sparkSession)
    films = stage(films.where(F.size("people") > 0).select("id", "people", F.to_json(F.sort_array("genres")).alias("genres")), "film-people")
    blocks = films.count() // block + 1
    shares = max(SHARES, blocks)
    deal = lambda parts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    searching = films.withColumn("share", deal(shares, 1)).withColumn("block", each(blocks))
    searched = films.withColumn("block", deal(blocks, 2)).withColumn("share", each(shares))

    def search(one: pa.Table, other: pa.Table) -> pa.Table:
        if not len(one) or not len(other):
            return pa.table({name: pa.array([], kind) for name, kind in zip(("id", "related_id", "shared_people", "shared_genres"), ["int64"] * 2 + ["int32"] * 2)})
        return _search(one, Block(other, n, frequent))

    found = searching.groupBy("share", "block").cogroup(searched.groupBy("share", "block")).applyInArrow(search, FOUND)
    order = Window.partitionBy("id").orderBy(F.desc("shared_people"), F.desc("shared_genres"), "related_id")
    return (found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
            .select("id", "position", "related_id", "shared_people", "shared_genres"))
