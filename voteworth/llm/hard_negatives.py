"""Hard negatives for contrastive training: close vectors of another label.

For each anchor vector the closest vectors of its own label are its positives. A hard
negative of a positive has another label and scores nearly as high, but not higher.

Scores are inner products. The anchors of a pass are linked by minimum spanning trees,
and every task walks the trees for its vectors. A vector's score at an anchor lies
within edge length times vector norm of its score at the parent anchor, so only
vectors whose bounds reach into a window that is still open are scored again. Each task
keeps the best few of every window, and these meet in one small ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voteworth.workspace import freeze

#: Anchors that are sent to all tasks at once; more of them take further passes over the vectors.
ANCHORS_A_PASS = 20_000
TREE_ANCHORS = 512
ROWS_AT_ONCE = 4096
#: Components are multiplied by this and rounded down, which makes all scores whole numbers.
SCALE = 256

_NO_ID = np.iinfo(np.int64).max


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree by distance, from the first vector: visiting order, parents (-1 at the root), edge lengths."""
    count = len(vectors)
    parent, length = np.full(count, -1), np.full(count, np.inf)
    order, left = np.zeros(count, np.int64), np.ones(count, bool)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    here, length[0] = 0, 0.0
    for k in range(count):
        order[k], left[here] = here, False
        away = np.sqrt(np.maximum(squares + squares[here] - 2 * (vectors @ vectors[here]), 0))
        closer = left & (away < length)
        length[closer], parent[closer] = away[closer], here
        here = int(np.argmin(np.where(left, length, np.inf)))
    return order, parent, length


@dataclass
class Anchors:
    """Anchors with the score windows that are searched for each, one column per window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    same_label: bool
    order: np.ndarray = field(init=False)
    parent: np.ndarray = field(init=False)
    length: np.ndarray = field(init=False)

    def __post_init__(self):
        parts = []
        for at in range(0, len(self.ids), TREE_ANCHORS):
            order, parent, length = spanning_tree(self.vectors[at : at + TREE_ANCHORS])
            parts.append((order + at, np.where(parent < 0, -1, parent + at), length))
        self.order, self.parent, self.length = (np.concatenate(x) for x in zip(*parts))


class Best:
    """The ``keep`` best rows of every window of every anchor: highest score first, then smallest id."""

    def __init__(self, anchors: Anchors, keep: int):
        self.anchors = anchors
        shape = (*anchors.lower.shape, keep)
        self.scores, self.ids = np.full(shape, -np.inf), np.full(shape, _NO_ID)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        known = self.anchors
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for a in known.order:
            parent = known.parent[a]
            if parent < 0:
                bounds.clear()
                low = high = vectors @ known.vectors[a]
            else:
                # The extra thousandth covers rounding; scores are whole numbers.
                reach = known.length[a] * norms * (1 + 1e-9) + 1e-3
                low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            floor = np.maximum(known.lower[a], self.scores[a, :, -1])
            wanted = ((labels == known.labels[a]) == known.same_label) & (ids != known.ids[a])
            hit = np.flatnonzero(wanted & (high >= floor.min()) & (low <= known.upper[a].max()))
            if 4 * len(hit) > len(ids):
                low = high = vectors @ known.vectors[a]
                found = low[hit]
            else:
                found = vectors[hit] @ known.vectors[a]
                low, high = low.copy(), high.copy()
                low[hit] = high[hit] = found
            bounds[a] = low, high
            for w in range(len(floor)):
                inside = (found >= floor[w]) & (found <= known.upper[a, w])
                if inside.any():
                    self._merge(a, w, found[inside], ids[hit[inside]])

    def _merge(self, a: int, w: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[a, w], scores), np.append(self.ids[a, w], ids)
        first = np.lexsort((ids, -scores))[: self.scores.shape[2]]
        self.scores[a, w], self.ids[a, w] = scores[first], ids[first]

    def rows(self) -> pd.DataFrame:
        """Each row that is among the best of any window of an anchor, once."""
        a, w, k = np.nonzero(self.ids != _NO_ID)
        found = pd.DataFrame({"anchor_id": self.anchors.ids[a], "id": self.ids[a, w, k], "score": self.scores[a, w, k].astype(np.int64)})
        return found.drop_duplicates()


def _matrix(column: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Scaled vectors as rows; missing components count as 0, those past ``width`` are left out."""
    lengths = column.value_lengths().to_numpy()
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def _search(vectors: DataFrame, anchors: Anchors, keep: int) -> DataFrame:
    """anchor_id, id, score of each task's best rows."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, keep)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, labels, column = batch.slice(at, ROWS_AT_ONCE).columns
                best.add(ids.to_numpy(), labels.to_numpy(), _matrix(column, shared.value.vectors.shape[1]))
        yield pa.RecordBatch.from_pandas(best.rows(), preserve_index=False)

    return vectors.mapInArrow(scan, "anchor_id long, id long, score long")


def _first(rows: DataFrame, keys: list[str], score: str, key: str, keep: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def usable_vectors(rows: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that can be compared, one for each id.

    Rows without an id, a label or a vector, or with a component that is null or not
    finite, are left out. Of rows that repeat an id, the one with the smallest label and
    vector counts.
    """
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & fine)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    repeated = freeze(rows.groupBy("id").count().where("count > 1").select("id"))
    if repeated.isEmpty():
        return rows
    one = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one"))
    return rows.join(repeated, "id", "left_anti").unionByName(one.select("id", "one.*"))


def _passes(anchors: DataFrame, size: int) -> Iterator[pa.Table]:
    """The anchors in order of id, ``size`` at a time."""
    left = anchors
    while (block := left.orderBy("id").limit(size).toArrow()).num_rows:
        yield block.combine_chunks()
        left = anchors.where(F.col("id") > block["id"][-1].as_py())


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    anchors_a_pass: int = ANCHORS_A_PASS,
) -> DataFrame:
    """The best ``negatives`` of each of the first ``positives`` of every anchor.

    Both tables come from ``usable_vectors``; anchors are also among the vectors. A
    negative scores from ``least_percent`` to 100 percent of its positive. Higher scores
    come first, ties by smaller id. An anchor without a positive, or a positive without a
    negative, has no row, nor has an empty table. Scores are exact below 2^53.
    """
    anchors, out = freeze(anchors), None
    for block in _passes(anchors, anchors_a_pass):
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        matrix = _matrix(block["vector"].combine_chunks())
        everything = np.full((len(ids), 1), np.inf)
        own = _search(vectors, Anchors(ids, labels, matrix, -everything, everything, True), positives)
        own = _first(own, ["anchor_id"], "score", "id", positives)
        own = freeze(own.withColumnsRenamed({"id": "positive_id", "score": "positive_score", "rank": "place"}))
        lower, upper = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        # At most ``positives`` rows for each anchor of the pass.
        known = own.toPandas()
        at = np.searchsorted(ids, known["anchor_id"]), known["place"].to_numpy(np.int64) - 1
        upper[at] = known["positive_score"]
        lower[at] = -(-known["positive_score"] * least_percent // 100)
        other = _search(vectors, Anchors(ids, labels, matrix, lower, upper, False), negatives)
        pairs = own.join(other.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}), "anchor_id").where(
            (F.col("positive_score") * least_percent <= F.col("negative_score") * 100) & (F.col("negative_score") <= F.col("positive_score"))
        )
        found = _first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        found = freeze(found.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"))
        out = found if out is None else out.unionByName(found)
    if out is None:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], schema)
    return out
