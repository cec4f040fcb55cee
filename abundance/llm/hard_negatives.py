"""Hard negatives: rows of another label that score just below an anchor's positives.

Vectors are scaled to whole numbers, so scores are exact inner products.  An
anchor's positives are the rows of its label with the highest scores.  For each
positive, the negatives are the best rows of other labels whose score is at most
the positive's and at least a given share of it.

Anchors are joined to trees in which each is near its parent.  A candidate x scores
<a, x> at anchor a, and at a child b no further from that than |b - a| |x|.  Walking
down a tree, this bounds every score by the one at the parent, and only candidates
whose bounds reach into the window of interest are scored again.

All candidates are compared with all anchors in blocks: parts of the candidates meet
trees of anchors.  Only the best few of each part leave a task.

Rows with a null label, a null vector, or a component that is null or not finite take
no part.  Vectors end in zeros as far as others are longer.  Of rows that share an
id, the least by label and vector counts.  Ties go to the smaller id.  Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abundance.llm.tables import ship, stored

SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 5
#: A negative scores at least this many hundredths of the positive.
LEAST = 80
PART_ROWS = 4096
TREE_ANCHORS = 1024
#: Groups of parts; each group gets one copy of all trees.
LANES = 64
BLOCK = "ids binary, labels binary, width int, bytes int, matrix binary"


@dataclass
class Block:
    """Rows of vectors: ids, labels and components, all whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        vectors = table.column("vector").combine_chunks()
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        matrix = np.zeros((len(sizes), sizes.max(initial=0)))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        whole = np.clip(np.floor(SCALE * matrix), -(2.0**62), 2.0**62).astype(np.int64)
        return cls(table.column("id").to_numpy(), table.column("label").to_numpy(), whole)

    def columns(self) -> list[pa.Array]:
        """The columns of ``BLOCK``, components in as few bytes as they need."""
        top = np.abs(self.matrix).max(initial=0)
        size = 2 if top < 1 << 15 else 4 if top < 1 << 31 else 8
        return [pa.array([self.ids.tobytes()]), pa.array([self.labels.tobytes()]),
                pa.array([self.matrix.shape[1]], pa.int32()), pa.array([size], pa.int32()),
                pa.array([self.matrix.astype(f"<i{size}").tobytes()])]

    @classmethod
    def read(cls, row: dict) -> Block:
        ids = np.frombuffer(row["ids"], np.int64)
        matrix = np.frombuffer(row["matrix"], f"<i{row['bytes']}").reshape(len(ids), row["width"])
        return cls(ids, np.frombuffer(row["labels"], np.int64), matrix.astype(np.int64))


def spanning_tree(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order in which each row follows its parent, the parents, and the distances to them.

    The tree has the least total distance.  The first row is its root, and its own parent.
    """
    rows = matrix.astype(float)
    parent, distance = np.zeros(len(rows), np.int64), np.full(len(rows), np.inf)
    distance[:1] = 0
    order, outside = [], np.ones(len(rows), bool)
    for _ in range(len(rows)):
        new = int(np.argmin(np.where(outside, distance, np.inf)))
        order.append(new)
        outside[new] = False
        gap = np.sqrt(((rows - rows[new]) ** 2).sum(axis=1))
        closer = outside & (gap < distance)
        parent[closer], distance[closer] = new, gap[closer]
    return np.array(order, np.int64), parent, distance


class TreeScores:
    """Scores of a part's candidates at the anchors of a tree, known exactly or between bounds."""

    def __init__(self, anchors: Block, part: Block, parent: np.ndarray, distance: np.ndarray) -> None:
        width = min(anchors.matrix.shape[1], part.matrix.shape[1])
        self.anchors, self.part = anchors.matrix[:, :width], part.matrix[:, :width]
        size = float(np.abs(self.anchors).max(initial=0)) * float(np.abs(self.part).max(initial=0)) * width
        self.kind = np.float64 if size < 2.0**53 else np.int64  # both are exact
        self.anchors, self.part = self.anchors.astype(self.kind), self.part.astype(self.kind)
        self.norms = np.sqrt((part.matrix.astype(float) ** 2).sum(axis=1))
        self.lengths = np.sqrt((anchors.matrix.astype(float) ** 2).sum(axis=1))
        self.parent, self.distance = parent, distance
        self.children = np.bincount(parent, minlength=len(parent))
        self.bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def enter(self, anchor: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores at ``anchor``, whose parent was entered before."""
        parent = int(self.parent[anchor])
        if parent == anchor:
            low = (self.part @ self.anchors[anchor]).astype(float)
            high = low.copy()
        else:
            # The last term covers rounding.
            reach = self.norms * (self.distance[anchor] + 1e-9 * (self.lengths[anchor] + self.lengths[parent])) + 1e-6
            low, high = self.bounds[parent]
            low, high = low - reach, high + reach
            self.children[parent] -= 1
            if not self.children[parent]:
                del self.bounds[parent]
        if self.children[anchor]:
            self.bounds[anchor] = low, high
        return low, high

    def score(self, anchor: int, chosen: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen candidates.  Bounds at the anchor's children profit from them."""
        exact = (self.part[chosen] @ self.anchors[anchor]).astype(np.int64)
        low[chosen] = high[chosen] = exact
        return exact


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, of equal ones those with the smallest ids."""
    return np.lexsort((ids, -scores))[:n]


def best_positives(scores: TreeScores, anchors: Block, part: Block, anchor: int, n: int) -> Iterator[tuple]:
    """(anchor, positive, score) of the ``n`` best candidates of the anchor's label."""
    low, high = scores.enter(anchor)
    own = np.flatnonzero((part.labels == anchors.labels[anchor]) & (part.ids != anchors.ids[anchor]))
    if len(own) > n:
        own = own[high[own] >= np.partition(low[own], -n)[-n]]
    exact = scores.score(anchor, own, low, high)
    for i in _best(exact, part.ids[own], n):
        yield int(anchors.ids[anchor]), int(part.ids[own[i]]), int(exact[i])


def best_negatives(scores: TreeScores, anchors: Block, part: Block, anchor: int, n: int,
                   positives: list[dict]) -> Iterator[tuple]:
    """(anchor, positive, negative, positive's score, negative's score) of the ``n`` best in each window."""
    low, high = scores.enter(anchor)
    windows = [(p["id"], p["score"]) for p in positives if p["score"] >= 0]  # below 0, windows are empty
    if not windows:
        return
    top, bottom = max(s for _, s in windows), min(s for _, s in windows) * LEAST / 100 * (1 - 1e-9)
    others = np.flatnonzero((part.labels != anchors.labels[anchor]) & (high >= bottom) & (low <= top))
    exact = scores.score(anchor, others, low, high)
    for positive, limit in windows:
        inside = np.flatnonzero((exact <= limit) & (exact >= -(-LEAST * limit // 100)))
        for i in inside[_best(exact[inside], part.ids[others[inside]], n)]:
            yield int(anchors.ids[anchor]), positive, int(part.ids[others[i]]), limit, int(exact[i])


def packed(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Rows (``id``, ``label``, ``vector``) in blocks of about ``size``, numbered from 0 in column ``name``."""
    n_blocks = max(1, -(-rows.count() // size))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table([pa.array([key[0].as_py()]), *Block.of(table).columns()],
                        [name, *(f.split()[0] for f in BLOCK.split(", "))])

    dealt = rows.withColumn(name, F.pmod(F.monotonically_increasing_id(), F.lit(n_blocks)))
    return dealt.groupBy(name).applyInArrow(pack, f"{name} long, {BLOCK}")


def _trees(anchors: DataFrame) -> DataFrame:
    """Trees of anchors (``id``, ``label``, ``vector``, ``positives``)."""
    n_trees = max(1, -(-anchors.count() // TREE_ANCHORS))
    known = "array<array<struct<score: bigint, id: bigint>>>"

    def build(key: tuple, table: pa.Table) -> pa.Table:
        block = Block.of(table)
        columns = [*block.columns(), *(pa.array([c.tobytes()]) for c in spanning_tree(block.matrix)),
                   pa.array([table.column("positives").to_pylist()],
                            pa.list_(pa.list_(pa.struct({"score": pa.int64(), "id": pa.int64()}))))]
        names = [*("a_" + f.split()[0] for f in BLOCK.split(", ")), "order", "parent", "distance", "positives"]
        return pa.table(columns, names)

    fields = ", ".join("a_" + f for f in BLOCK.split(", "))
    dealt = anchors.withColumn("tree", F.pmod(F.monotonically_increasing_id(), F.lit(n_trees)))
    return dealt.groupBy("tree").applyInArrow(
        build, f"{fields}, order binary, parent binary, distance binary, positives {known}")


def _meetings(parts: DataFrame, trees: DataFrame) -> DataFrame:
    """Every part of the candidates with every tree.

    The trees are copied once for each lane, not for each part, so what is moved grows
    with the rows.  Spark can't tell the size of these copies.  The hint keeps it from
    gathering them in the driver to broadcast them.
    """
    copies = trees.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LANES - 1).cast("long"))))
    return parts.withColumn("lane", F.pmod("part", F.lit(LANES))).join(copies.hint("merge"), "lane").drop("lane")


def _search(parts: DataFrame, trees: DataFrame, n: int, names: list[str]) -> DataFrame:
    """The best rows of each part for each anchor: positives, or negatives if positives are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                part = Block.read(row)
                anchors = Block.read({k[2:]: v for k, v in row.items() if k.startswith("a_")})
                order, parent = (np.frombuffer(row[k], np.int64) for k in ("order", "parent"))
                scores = TreeScores(anchors, part, parent, np.frombuffer(row["distance"]))
                found = []
                for anchor in order:
                    known = row["positives"][anchor]
                    found += best_positives(scores, anchors, part, anchor, n) if known is None else best_negatives(
                        scores, anchors, part, anchor, n, known)
                columns = zip(*found) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return _meetings(parts, trees).mapInArrow(run, ", ".join(f"{c} long" for c in names))


def _one_each(rows: DataFrame) -> DataFrame:
    """One row for each id, of several the least."""
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score`` of the
    hard negatives of all anchors, which are the rows for which ``is_anchor`` holds."""
    ship(rows.sparkSession)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole)
    columns = [F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
               F.col(vector).alias("vector")]
    candidates = _one_each(sound.select(*columns))
    parts = stored(packed(candidates, "part", PART_ROWS), "vector-parts")
    if parts.isEmpty():
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = _one_each(sound.where(is_anchor).select(*columns))

    unknown = F.lit(None).cast("array<struct<score: bigint, id: bigint>>")
    near = _search(parts, _trees(anchors.withColumn("positives", unknown)), N_POSITIVES,
                   ["anchor_id", "positive_id", "score"])
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    positives = near.withColumn("n", F.row_number().over(first)).where(F.col("n") <= N_POSITIVES).groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", F.col("positive_id").alias("id"))).alias("positives"))

    known = stored(anchors.join(positives, "id"), "positives")
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    below = _search(parts, _trees(known), N_NEGATIVES, names)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return below.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= N_NEGATIVES).select(
        *names[:2], "rank", *names[2:])
