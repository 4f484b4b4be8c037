"""Links between similar sets, found by subsets and by inverted lists.

Two sets are similar if 100 * common elements >= percent * all elements of
both.  Small sets list all their subsets of the size that two similar sets
must share: equal subsets are links, without comparing anything.  For large
sets that would be too many; they enter the inverted lists of their rarest
elements, as many as any similar set must meet at least one of.  The boundary
is the size up to which listing subsets moves less data.

Lists are scanned up to three times: first every set is paired with one that
it may resemble, in long lists only with the first, which joins most families
of near copies; then, in lists where more pairs are possible, the parts of a
family are joined by their nearest pairs, fewer than there are parts; last,
every set is paired with all those it is not joined to yet, by finer bitmaps,
as a large family has many sets that are only just too different.  Pairs are tested by bitmaps of their elements, which bound the
number of differences from below: no similar pair is passed over, and what
they let through is compared exactly.  No list is capped; after the first
scan a long one is tested by many tasks, a pair of blocks in each.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator
from itertools import combinations, groupby, islice
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.components import components
from cinestat.session import small_batches
from cinestat.sources.staging import stage, staged

SLOTS, SLICE = 1 << 20, 1 << 14
BLOCK = 512
BYTES = 1 << 19  # text handled at once; hashing it takes many times its size

# The distinct elements of each text, as sorted unsigned 64-bit hashes.
SetMaker = Callable[[list[str | None]], list[np.ndarray]]


def common_needed(a: int, b: int, percent: int) -> int:
    """The fewest common elements of similar sets of sizes ``a`` and ``b``."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def prefix(size: int, percent: int) -> int:
    """How many of its rarest elements a set enters the lists of."""
    return size - -(-percent * size // 100) + 1


def boundary(percent: int) -> int:
    """The largest size up to which the subsets of a set are fewer numbers to
    move than its list entries, each with the set."""
    size = 1
    while sum(comb(size, common_needed(size, b, percent)) for b in partner_sizes(size, percent)
              if common_needed(size, b, percent) <= min(size, b)) <= prefix(size, percent) * (size + 1):
        size += 1
    return size - 1


def subset_keys(elements: np.ndarray, percent: int, most: int) -> list[tuple[int, int]]:
    """(key, side) of each subset shared with a similar set of at most
    ``most`` elements; side 0 is the smaller set, 2 both of equal size."""
    size, keys = len(elements), []
    for other in partner_sizes(size, percent):
        needed = common_needed(size, other, percent)
        if other > most or needed > min(size, other):
            continue
        side = 2 if other == size else int(size > other)
        name = min(size, other) << 32 | max(size, other)
        for subset in combinations(elements.tolist(), needed):
            digest = hashlib.blake2b(np.array([name, *subset], "<u8").tobytes(), digest_size=8).digest()
            keys.append((int.from_bytes(digest, "little", signed=True), side))
    return keys


def _in_parts(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``BYTES`` bytes, and where each begins."""
    begin, size, part = 0, 0, []
    for at, text in enumerate(texts):
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= BYTES:
            yield begin, part
            begin, size, part = at + 1, 0, []
    if part:
        yield begin, part


def frequencies(docs: DataFrame, text_col: str, make: SetMaker) -> np.ndarray:
    """How often elements of each hash slot occur in the whole table: a
    fixed 4 MB, whatever the table's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, part in _in_parts(batch.column(0)):
                for found in make(part):
                    np.add.at(total, found & np.uint64(SLOTS - 1), 1)
        salt = TaskContext.get().partitionId() % 64
        slices = [zlib.compress(x.tobytes(), 1) for x in total.reshape(-1, SLICE)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(slices)), pa.int32()),
                                          "salt": pa.array([salt] * len(slices), pa.int32()), "counts": slices})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
        return pa.table({"slice": table.column("slice")[:1], "salt": table.column("salt")[:1],
                         "counts": [zlib.compress(total.tobytes(), 1)]})

    schema = "slice int, salt int, counts binary"
    counts = docs.select(text_col).mapInArrow(count, schema)
    for keys in (["slice", "salt"], ["slice"]):
        counts = counts.groupBy(*keys).applyInArrow(add, schema)
    total = np.zeros((SLOTS // SLICE, SLICE), np.int64)
    for row in counts.collect():
        total[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return np.minimum(total.ravel(), np.iinfo(np.uint32).max).astype(np.uint32)


def bitmap(elements: np.ndarray, slots: int = 2) -> bytes:
    """One bit for every slot that an odd number of elements falls into, in
    at least ``slots`` times as many slots as elements.  Halving the number of slots
    folds the halves together."""
    bits = np.zeros(1 << max(6, (slots * len(elements) - 1).bit_length()), np.uint8)
    np.bitwise_xor.at(bits, (elements >> np.uint64(32)).astype(np.int64) & len(bits) - 1, 1)
    return np.packbits(bits).tobytes()


def by_length(elements: np.ndarray, size: int, percent: int) -> np.ndarray:
    """List keys that keep sets of very different lengths apart: lengths are
    partitioned so that similar sets lie in the same part or in neighbouring
    ones, and a set enters its own part and the next."""
    part = int(math.log(size) / math.log(100 / percent) + 1e-9) if percent < 100 else size
    keys = elements * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate([keys + np.uint64(part), keys + np.uint64(part + 1)])


def similar_sets(docs: DataFrame, make: SetMaker, percent: int, *, id_col: str = "doc_id",
                 text_col: str = "text", length_parts: bool = False) -> DataFrame:
    """``(id, size, component)`` for each row: the size of its text's set and
    the smallest id it reaches through links, its own if it has none.

    Equal sets are one class and are compared once.  Empty sets link with
    nothing.  Ids are integers; a row with a null id links with nothing and
    has a null component, and rows sharing an id share its links.
    """
    with small_batches(docs.sparkSession):
        return _joined(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), make, percent, length_parts)


def _joined(docs: DataFrame, make: SetMaker, percent: int, length_parts: bool) -> DataFrame:
    """``similar_sets`` of ``id`` and ``text``."""
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(frequencies(docs, "text", make))
    light = boundary(percent)
    heavy = -(-percent * (light + 1) // 100)  # the smallest set that a large one may resemble
    # List keys are as many bits of an element's hash as keep nearly all lists apart.
    bits = np.uint64((1 << min(64, int(common.value.sum(dtype=np.uint64)).bit_length() + 8)) - 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = common.value
        for batch in batches:
            for begin, part in _in_parts(batch.column(1)):
                sizes, digests, keys, subsets, bitmaps = [], [], [], [], []
                for found in make(part):
                    size = len(found)
                    sizes.append(size)
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if size else None)
                    rare = []
                    if size >= heavy:
                        order = np.argsort(counts[found & np.uint64(SLOTS - 1)], kind="stable")
                        rare = found[order[:prefix(size, percent)]]
                        rare = ((by_length(rare, size, percent) if length_parts else rare) & bits).view(np.int64)
                    keys.append(rare)
                    bitmaps.append(bitmap(found) if len(rare) else None)
                    subsets.append([{"key": k, "side": s} for k, s in subset_keys(found, percent, light)]
                                   if 0 < size <= light else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(part)), pa.array(sizes, pa.int32()),
                     pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("side", pa.int32())]))),
                     pa.array(bitmaps, pa.binary())],
                    names=["id", "size", "digest", "keys", "subsets", "bitmap"])

    sets = stage(docs.mapInArrow(describe, "id long, size int, digest binary, keys array<long>, "
                                 "subsets array<struct<key long, side int>>, bitmap binary")
                 .withColumn("row", F.monotonically_increasing_id()), "sets")
    # One row of each class stands for it, also where rows are repeated; copies are mostly combined before the shuffle.
    classes = stage(sets.where("id is not null and size > 0").groupBy("digest")
                    .agg(F.min(F.struct("id", "row")).alias("first")).select("digest", "first.*"), "classes")
    of_classes = lambda *columns: sets.select("row", "id", *columns).join(classes.select("row"), "row", "left_semi")
    links = (_subset_links(of_classes("subsets").where(F.size("subsets") > 0))
             .unionByName(_list_links(docs, of_classes("size", "keys"), of_classes("size", "bitmap"), make, percent)))
    found = stage(classes.select("digest", "id").join(components(links), F.col("id") == F.col("node"), "left")
                  .select("digest", F.coalesce("component", "id").alias("component")), "components")
    # Rows that share an id are one node even where their texts differ.
    return (sets.select("id", "size", "digest").join(found, "digest", "left")
            .select("id", "size", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")))


def _subset_links(classes: DataFrame) -> DataFrame:
    entries = classes.select("id", F.explode("subsets").alias("s")).select("id", "s.*")
    met = (entries.groupBy("key")
           .agg(F.min(F.when(F.col("side") != 1, F.col("id"))).alias("small"),
                F.min(F.when(F.col("side") != 0, F.col("id"))).alias("large"), F.count("*").alias("n"))
           .where("n > 1 and small is not null and large is not null"))
    return (entries.join(met, "key")
            .select(F.col("id").alias("a"), F.when(F.col("side") == 1, F.col("small")).otherwise(F.col("large")).alias("b"))
            .unionByName(met.select(F.col("small").alias("a"), F.col("large").alias("b"))))


def _list_links(docs: DataFrame, sets: DataFrame, bitmaps: DataFrame, make: SetMaker, percent: int) -> DataFrame:
    own_list, mark = Window.partitionBy("key"), F.xxhash64("row")
    by_size = own_list.orderBy("size")
    # Only sets with another of similar size in the list can link there.
    near = (sets.select("row", "size", F.explode("keys").alias("key"))
            .withColumns({"below": F.lag("size").over(by_size), "above": F.lead("size").over(by_size)})
            .where(f"100 * below >= {percent} * size or 100 * size >= {percent} * above")
            .withColumns({"n": F.count("*").over(own_list), "x": F.bit_xor(mark).over(own_list), "y": F.bit_xor(F.xxhash64(mark)).over(own_list)})
            .where("n > 1").drop("below", "above", "size"))
    with staged(near, "near") as near:
        # Many lists hold the same sets; one of them is enough.
        lists = near.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key")
        members = (near.join(lists, "key").select("key", "row", "n")
                   .join(bitmaps.where("bitmap is not null"), "row").drop("row"))
        with staged(members, "members") as members:
            return _links_of(members, docs, make, percent)


def _links_of(members: DataFrame, docs: DataFrame, make: SetMaker, percent: int) -> DataFrame:
    """A stored table of links that join all similar sets of each list."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for key, group in groupby(rows, key=lambda row: row[0]):
            first = next(group)
            if first[1] <= BLOCK:
                _, _, ids, sizes, bitmaps = map(list, zip(first, *group))
                possible = possible_links(ids, list(range(len(ids))), sizes, bitmaps, percent)
                pairs = list({b: (a, b) for _, a, b in reversed(possible)}.values())
                if pairs:
                    yield _pairs(pairs, key if len(possible) > len(pairs) else None)
            else:
                near_first = ((first[2], row[2]) for row in group if may_be_similar(*first[3:], *row[3:], percent))
                yield _pairs([], key)
                while pairs := list(islice(near_first, 10_000)):
                    yield _pairs(pairs)

    scanned = (members.select("key", "n", "id", "size", "bitmap").repartition("key").sortWithinPartitions("key", "id")
               .mapInArrow(scan, "a long, b long, open long"))
    with staged(scanned, "scanned") as scanned, staged(_once(scanned.where("a is not null")), "pairs") as compared:
        links = _similar(docs, compared, make, percent)
        split = _split_lists(members, scanned, links)
        with staged(_between_groups(split, percent, nearest=True), "scanned") as scanned, \
                staged(_once(scanned).join(compared, ["a", "b"], "left_anti"), "pairs") as nearest:
            links = links.unionByName(_similar(docs, nearest, make, percent))
            if scanned.where("open is not null").isEmpty():
                return links
            with staged(_split_lists(members, scanned, links), "split") as split:
                finer = split.drop("size", "bitmap").join(_fine_bitmaps(docs, split.select("id").distinct(), make), "id")
                others = _once(_between_groups(finer, percent)).join(compared.unionByName(nearest), ["a", "b"], "left_anti")
                with staged(others, "pairs") as others:
                    return links.unionByName(_similar(docs, others, make, percent))


def _split_lists(members: DataFrame, scanned: DataFrame, links: DataFrame) -> DataFrame:
    """Members, with their ``component``, of the lists that ``scanned`` left open and ``links`` do not join yet."""
    open_lists = scanned.where("open is not null").select(F.col("open").alias("id")).distinct()
    joined = (members.where(possibly_in(open_lists)("key")).join(open_lists.withColumnRenamed("id", "key"), "key", "left_semi")
              .join(components(links), F.col("id") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "id")))
    split = joined.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    return joined.join(split, "key").select("key", "n", "id", "component", "size", "bitmap")


def _between_groups(members: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Pairs of a list's members that may be similar and are of different
    components; with ``nearest`` only the nearest that join all that can be
    joined, and the lists where more are possible."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    placed = (members.withColumn("own", F.pmod(F.xxhash64("id", F.lit("block")), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "id", "component", "size", "bitmap"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (key, i, j), group in groupby(rows, key=lambda row: row[:3]):
            own, ids, groups, sizes, bitmaps = map(list, zip(*(row[3:] for row in group)))
            possible = possible_links(ids, groups, sizes, bitmaps, percent, own if i != j else None)
            pairs = joining_links(possible, dict(zip(ids, groups))) if nearest else [(a, b) for _, a, b in possible]
            if pairs:
                yield _pairs(pairs, key if len(possible) > len(pairs) else None)

    return (placed.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(test, "a long, b long, open long"))


def _pairs(pairs: list[tuple[int, int]], open_list: int | None = None) -> pa.RecordBatch:
    """Rows of pairs and, if given, one more that names a list to scan again."""
    more = [] if open_list is None else [None]
    return pa.RecordBatch.from_arrays([*(pa.array([p[k] for p in pairs] + more, pa.int64()) for k in (0, 1)),
                                       pa.array([None] * len(pairs) + [open_list] * len(more), pa.int64())],
                                      names=["a", "b", "open"])


def _once(pairs: DataFrame) -> DataFrame:
    """Each pair of different ids once, the smaller id first."""
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def may_be_similar(size: int, bits: bytes, other_size: int, other_bits: bytes, percent: int) -> bool:
    """False only if two sets differ in too many elements to be similar."""
    if len(bits) > len(other_bits):
        size, bits, other_size, other_bits = other_size, other_bits, size, bits
    if 100 * min(size, other_size) < percent * max(size, other_size):
        return False
    a, b, width = int.from_bytes(bits, "little"), int.from_bytes(other_bits, "little"), 8 * len(bits)
    while b >> width:
        a, b = a ^ (b & (1 << width) - 1), b >> width
    both = size + other_size
    # common = (both - differences) / 2, and similar if 100 * common >= percent * (both - common)
    return (100 + percent) * (both - (a ^ b).bit_count()) >= 2 * percent * both


def possibly_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every id in ``ids`` passes and few others do, so that rows
    can be left out before they are shuffled.  It takes at least 32 bits for
    each id but never more than 128 MB; beyond that more others pass."""
    slots, piece = 1 << min(30, max(20, (32 * ids.count()).bit_length())), 1 << 17
    slot_of = lambda id_: F.pmod(F.xxhash64(id_), F.lit(slots))

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(piece, bool)
        bits[table.column("slot").to_numpy() % piece] = True
        return pa.table({"piece": table.column("piece")[:1], "bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    pieces = (ids.select(slot_of("id").alias("slot")).distinct().withColumn("piece", F.floor(F.col("slot") / piece))
              .groupBy("piece").applyInArrow(pack, "piece long, bits binary"))
    found = np.zeros((slots // piece, piece // 8), np.uint8)
    for row in pieces.collect():
        found[row["piece"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(found.ravel())

    @F.pandas_udf("boolean")
    def marked(slot: pd.Series) -> pd.Series:
        at = slot.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return lambda id_: marked(slot_of(id_))


def _sets_of(docs: DataFrame, ids: DataFrame, make: SetMaker, describe: Callable[[list[np.ndarray]], dict], schema: str) -> DataFrame:
    """``id`` and what ``describe`` tells of the sets of the texts with one of ``ids``."""

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in _in_parts(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(begin, len(part)), **describe(make(part))})

    return (docs.where(possibly_in(ids)("id")).join(ids, "id", "left_semi").select("id", "text").distinct()
            .mapInArrow(of_texts, f"id long, {schema}"))


def _fine_bitmaps(docs: DataFrame, ids: DataFrame, make: SetMaker) -> DataFrame:
    return _sets_of(docs, ids, make, lambda sets: {"size": pa.array([len(x) for x in sets], pa.int32()),
                                                   "bitmap": pa.array([bitmap(x, 16) for x in sets], pa.binary())},
                    "size int, bitmap binary").where("size > 0")


def _similar(docs: DataFrame, pairs: DataFrame, make: SetMaker, percent: int) -> DataFrame:
    """A stored table of those of ``pairs`` (``a``, ``b``, ids) whose texts' sets are similar."""

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    elements = _sets_of(docs, wanted, make, lambda sets: {"elements": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))},
                        "elements array<long>")
    with staged(elements, "elements") as elements:
        both = (pairs.join(elements.select(F.col("id").alias("a"), F.col("elements").alias("ea")), "a")
                .join(elements.select(F.col("id").alias("b"), F.col("elements").alias("eb")), "b")
                .withColumn("common", F.size(F.array_intersect("ea", "eb"))))
        return stage(both.where(F.expr(f"100 * common >= {percent} * (size(ea) + size(eb) - common)")).select("a", "b"), "links")


def possible_links(ids: list[int], groups: list[int], sizes: list[int], bitmaps: list[bytes], percent: int,
                   own: list[int] | None = None) -> list[tuple[int, int, int]]:
    """Pairs of a block that may be similar and are not in one group yet, each
    after the number of bits it differs in; with ``own``, only pairs between
    different blocks."""
    size, group, side, width = np.array(sizes), np.array(groups), np.array(own or [0] * len(ids)), np.array([len(b) for b in bitmaps])
    found = []
    for shortest in np.unique(width).tolist():
        # Each set with all later ones of its bitmap's width and with longer ones, folded to that width.
        same = np.flatnonzero(width == shortest)
        rows = np.append(same, np.flatnonzero((width > shortest) & (percent * size <= 100 * size[same].max())))
        folded = np.array([np.bitwise_xor.reduce(np.frombuffer(bitmaps[k], np.uint8).reshape(-1, shortest)) for k in rows])
        for at, row in enumerate(same.tolist()):
            later = rows[at + 1:]
            both = size[later] + size[row]
            open_ = (group[later] != group[row]) & (100 * np.minimum(size[later], size[row]) >= percent * np.maximum(size[later], size[row]))
            if own:
                open_ &= side[later] != side[row]
            open_ = np.flatnonzero(open_)
            if len(open_):
                differ = np.bitwise_count(folded[at + 1 + open_] ^ folded[at]).sum(1, dtype=np.int64)
                near = (100 + percent) * (both[open_] - differ) >= 2 * percent * both[open_]
                found += [(d, ids[row], ids[k]) for d, k in zip(differ[near].tolist(), later[open_[near]].tolist())]
    return found


def joining_links(possible: list[tuple[int, int, int]], groups: dict[int, int]) -> list[tuple[int, int]]:
    """The nearest of ``possible`` links that join all groups which they can
    join, always fewer than there are groups."""
    parent = {group: group for group in groups.values()}

    def first(group: int) -> int:
        while parent[group] != group:
            parent[group] = group = parent[parent[group]]
        return group

    links = []
    for _, a, b in sorted(possible):
        one, other = first(groups[a]), first(groups[b])
        if one != other:
            parent[one] = other
            links.append((a, b))
    return links
