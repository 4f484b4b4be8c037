"""Hard negatives: rows of other labels that score almost as high as a positive.

Rows are packed into trees of bounding boxes by sort-tile-recursive packing:
ranges of labels and of the first coordinate go to different parts, and each
part is tiled along its widest coordinates into leaves.  A box bounds every
coordinate, so it bounds the inner product with an anchor from both sides.
An anchor takes boxes from a queue, the highest bound first.  It passes over
those outside its score windows and stops at the first that lies strictly
below the worst of the best rows found so far, so ties are still decided by id.

Every anchor meets every part.  They meet in blocks, one task for each pair of
a part and a block of anchors; only the best rows of each pair are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.vectors import matrix
from cinestat.sources.staging import stage

LEAF = 256  # rows of a leaf
FAN = 16  # boxes under one box
TILED = 3  # coordinates that a part is tiled along
PART_ROWS = (1 << 12, 1 << 17)  # the fewest and the most rows of a part
ANCHORS = 1 << 14  # anchors of a block

FOUND = "anchor_id long, window int, id long, score long"


def tiles(keys: list[np.ndarray], leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each leaf: rows are sorted by the first key and cut into
    slabs, each slab by the next one, so that leaves are compact in all."""
    parts = [np.arange(len(keys[0]))]
    for done, key in enumerate(keys):
        cut = []
        for rows in parts:
            slabs = int(np.ceil(max(1, len(rows) / leaf) ** (1 / (len(keys) - done))))
            cut += np.array_split(rows[np.argsort(key[rows], kind="stable")], slabs)
        parts = cut
    return [rows for rows in parts if len(rows)]


def narrow(x: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them."""
    return x.astype(np.result_type(np.min_scalar_type(x.min(initial=0)), np.min_scalar_type(x.max(initial=0)), np.int8))


class Tree:
    """Boxes over leaves, each a tuple (ids, labels, rows of a matrix)."""

    def __init__(self, leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        width = max(x.shape[1] for _, _, x in leaves)
        self.leaves = [(ids, labels, np.pad(x, ((0, 0), (0, width - x.shape[1])))) for ids, labels, x in leaves]
        low = np.array([x.min(0) for _, _, x in self.leaves], float)
        high = np.array([x.max(0) for _, _, x in self.leaves], float)
        labels = np.array([(labels.min(), labels.max()) for _, labels, _ in self.leaves])
        self.levels = [(low, high, labels)]
        while len(low) > FAN:
            cuts = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            labels = np.stack([np.minimum.reduceat(labels[:, 0], cuts), np.maximum.reduceat(labels[:, 1], cuts)], 1)
            self.levels.append((low, high, labels))

    def search(self, anchor: int, label: int, same: bool, vector: np.ndarray, windows: list[tuple[float, float]],
               k: int) -> list[list[tuple[int, int]]]:
        """For each window, the ``k`` best (-score, id) of rows that score
        within it and have the anchor's label or, without ``same``, another."""
        width = self.levels[0][0].shape[1]
        a = np.zeros(width)
        a[:min(width, len(vector))] = vector[:width]
        up, down = np.maximum(a, 0), np.minimum(a, 0)
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        # What a score must reach to count, for each window.
        needed = [low for low, _ in windows]
        queue: list[tuple[float, int, int]] = []

        def enter(level: int, begin: int, end: int) -> None:
            low, high, labels = (part[begin:end] for part in self.levels[level])
            most, least = high @ up + low @ down, low @ up + high @ down
            fits = (labels[:, 0] <= label) & (label <= labels[:, 1]) if same else (labels != label).any(1)
            for at in np.flatnonzero(fits).tolist():
                if any(most[at] >= need and least[at] <= top for need, (_, top) in zip(needed, windows)):
                    heappush(queue, (-most[at], level, begin + at))

        enter(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue and -queue[0][0] >= min(needed, default=inf):
            _, level, at = heappop(queue)
            if level:
                enter(level - 1, at * FAN, (at + 1) * FAN)
                continue
            ids, labels, x = self.leaves[at]
            scores = x @ vector[:width] if len(vector) >= width else x[:, :len(vector)] @ vector
            open_ = ((labels == label) if same else (labels != label)) & (ids != anchor) & (scores >= min(needed))
            rows = np.flatnonzero(open_)
            rows = rows[np.lexsort((ids[rows], -scores[rows]))]
            scores, ids = scores[rows], ids[rows]
            for w, (_, top) in enumerate(windows):
                begin = int(np.searchsorted(-scores, -top)) if top < inf else 0
                end = min(begin + k, int(np.searchsorted(-scores, -needed[w], side="right"))) if needed[w] > -inf else begin + k
                if end > begin:
                    best[w] = sorted(best[w] + list(zip((-scores[begin:end]).tolist(), ids[begin:end].tolist())))[:k]
                    if len(best[w]) == k:
                        needed[w] = -best[w][-1][0]
        return best


def pack(rows: DataFrame) -> DataFrame:
    """Leaves of the rows ``(id, label, vector)``, and the part each belongs to."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64()))]))
        if not table.num_rows:
            return
        ids, labels = (table.column(k).to_numpy() for k in (0, 1))
        x = narrow(matrix(table.column(2).combine_chunks()))
        # Exact repeats of a row share all that parts are cut by, so they meet here.
        if len(np.unique(ids)) < len(ids):
            _, first = np.unique(np.column_stack([ids, labels, x]), axis=0, return_index=True)
            ids, labels, x = ids[first], labels[first], x[first]
        widest = np.argsort(-x.astype(float).var(0), kind="stable")[:TILED]
        found = tiles([labels, *x[:, widest].T])
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part] * len(found), pa.int32()), "ids": pa.array([ids[r] for r in found], pa.list_(pa.int64())),
            "labels": pa.array([labels[r] for r in found], pa.list_(pa.int64())),
            "kind": [x.dtype.str] * len(found), "x": pa.array([x[r].tobytes() for r in found], pa.binary())})

    count = rows.count()
    least, most = PART_ROWS
    parts = -(-count // min(most, max(least, -(-count // rows.sparkSession.sparkContext.defaultParallelism))))
    return stage(rows.repartitionByRange(max(1, parts), "label", F.get("vector", F.lit(0)), "id")
                 .mapInArrow(leaves, "part int, ids array<long>, labels array<long>, kind string, x binary"), "boxes")


def best_rows(tree: DataFrame, anchors: DataFrame, k: int, *, same: bool) -> DataFrame:
    """The ``k`` best rows for each anchor and each of its score windows:
    ``anchor_id``, ``window``, ``id``, ``score``, ``rank``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, an array of
    (low, high); a null bound is open.
    """
    blocks = max(1, -(-anchors.count() // ANCHORS))
    last = tree.agg(F.max("part")).first()[0] or 0
    placed = (anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last)))))
    boxes = tree.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def meet(boxes: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if boxes.num_rows and anchors.num_rows:
            leaves = []
            for row in boxes.select(["ids", "labels", "kind", "x"]).to_pylist():
                ids = np.array(row["ids"])
                x = np.frombuffer(row["x"], row["kind"]).reshape(len(ids), -1)
                leaves.append((ids, np.array(row["labels"]), x.astype(np.int64)))
            tree = Tree(leaves)
            for row in anchors.select(["id", "label", "vector", "windows"]).to_pylist():
                windows = [(-inf if w["low"] is None else w["low"], inf if w["high"] is None else w["high"]) for w in row["windows"]]
                best = tree.search(row["id"], row["label"], same, np.array(row["vector"], np.int64), windows, k)
                found += [(row["id"], w, other, -score) for w, rows in enumerate(best) for score, other in rows]
        columns = zip(*found) if found else [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=["anchor_id", "window", "id", "score"])

    found = boxes.groupBy("part", "block").cogroup(placed.groupBy("part", "block")).applyInArrow(meet, FOUND)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 5, least: int = 80,
                   most: int = 100, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``: for each of an anchor's best rows of its own label, the
    best rows of other labels that score from ``least`` to ``most`` percent of it.

    Vectors and labels are integers, and the score is the inner product, which
    must fit 64 bits; ties go to the smaller id.  ``anchors`` tells which rows
    are anchors.  Rows with a null id, label or vector, or a null entry, take
    no part.  Exact repeats of a row count once; rows that only share an id
    are rows of their own, but only the first of them can be an anchor, and an
    anchor's own id is never its positive or negative.  A shorter vector is
    followed by zeros.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<long>").alias("vector"), anchors.alias("anchor"))
            .where("id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)"))
    tree = pack(rows.drop("anchor"))
    chosen = stage(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "anchors")
    everything = F.expr("array(named_struct('low', cast(null as long), 'high', cast(null as long)))")
    positive = stage(best_rows(tree, chosen.withColumn("windows", everything), positives, same=True), "positives")
    pairs = F.sort_array(F.collect_set(F.struct("score", "id")))  # a few for each anchor
    wanted = (positive.groupBy(F.col("anchor_id").alias("id")).agg(pairs.alias("positives"))
              .withColumn("windows", F.transform("positives", lambda p: F.struct(
                  F.ceil(p["score"].cast("decimal(30,0)") * least / 100).cast("long").alias("low"),
                  F.floor(p["score"].cast("decimal(30,0)") * most / 100).cast("long").alias("high")))))
    wanted = stage(chosen.join(wanted, "id"), "windows")
    negative = best_rows(tree, wanted.drop("positives"), negatives, same=False)
    return (negative.join(wanted.select(F.col("id").alias("anchor_id"), "positives"), "anchor_id")
            .withColumn("positive", F.col("positives")[F.col("window")])
            .select("anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")))
