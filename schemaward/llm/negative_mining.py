"""Hard negatives for contrastive training.

For an anchor and each of its positives, the nearest rows of the same label, good negatives are
rows of another label that score high, yet clearly below the positive.

Inner products with one anchor say much about those with a similar anchor: they differ by at
most the distance of the two anchors times the candidate's length.  Anchors are therefore tied
into a spanning tree of short edges.  From the root down, each anchor's scores are bounded by
its parent's, and only candidates whose bounds overlap the wanted window are scored exactly.

Vectors and anchors are dealt into blocks of bounded size; each block of anchors meets each
block of vectors in a task of its own, which returns the best few rows per anchor and window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaward.session import write_intermediate

#: Most vectors and anchors that meet in one task, on average.
VECTOR_BLOCK, ANCHOR_BLOCK = 8_192, 512
#: Scores up to this size are exact as doubles.
EXACT = 2.0**52

FOUND = "row long, place long, anchor_id long, positive_id long, positive_score long, found_id long, score long"


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The best negatives for every anchor, a row where ``is_anchor`` holds, and its positives.

    Components are multiplied by ``scale`` and rounded down, so scores are integer inner
    products and exact.  Higher scores come first, equal ones by the smaller key.  An anchor's
    positives are the first other rows of its label; a positive's negatives are the first rows
    of other labels that score between the two ``percent`` of the positive's score, both
    included.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; with fewer rows than asked for, all of them.

    Rows with a null key, label, vector or component, a non-finite component, or a vector of
    another length than most take no part, nor do vectors so long that their scores could
    exceed 64 bits.  A repeated anchor has each of its results as often as it occurs.  An
    empty table gives no rows."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(finite).select(
        F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"), scaled.alias("vector"), is_anchor.alias("is_anchor")
    ).where(
        "vec_id is not null and label is not null"
    ).where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < 2.0**62)
    kept = write_intermediate(usable.withColumn("row", F.monotonically_increasing_id()))
    size = kept.agg(
        F.mode(F.size("vector")).alias("dimensions"), F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")
    ).first()
    rows = kept.where(F.size("vector") == F.lit(size["dimensions"]))
    blocks = (-(-size["anchors"] // ANCHOR_BLOCK) or 1, -(-size["rows"] // VECTOR_BLOCK) or 1)

    everything = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score")))
    anchors = rows.where("is_anchor").select("row", "vec_id", "label", "vector", everything.alias("positives"))
    near = _search(anchors, rows, blocks, positives, None)
    chosen = write_intermediate(near.groupBy("row").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives")))
    found = _search(anchors.drop("positives").join(chosen, "row"), rows, blocks, negatives, percent)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def _search(
    anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], best: int, percent: tuple[int, int] | None
) -> DataFrame:
    """The ``best`` rows for each anchor and positive: of the anchor's own label without
    ``percent``, else of other labels and within the positive's window."""
    anchor_blocks, vector_blocks = blocks
    own = F.pmod(F.hash("row"), F.lit(anchor_blocks))
    dealt_anchors = anchors.select(
        own.alias("anchor_block"), F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))).alias("vector_block"), "*"
    )
    dealt_rows = rows.select(
        F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchor_block"),
        F.pmod(F.hash("row"), F.lit(vector_blocks)).alias("vector_block"),
        # Columns of their own, as both sides of the cogroup come from one table.
        *[F.col(name).alias(name) for name in ("row", "vec_id", "label", "vector")],
    )
    meeting = ["anchor_block", "vector_block"]

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(asked, block, best, percent)

    found = dealt_anchors.groupBy(*meeting).cogroup(dealt_rows.groupBy(*meeting)).applyInArrow(search, FOUND)
    order = Window.partitionBy("row", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as (point, parent, distance), parents first; the root has
    itself as parent."""
    squares = (points**2).sum(axis=1)
    distance = np.full(len(points), np.inf)
    parent = np.arange(len(points))
    left = np.ones(len(points), bool)
    tree, point = [], 0
    for _ in range(len(points)):
        left[point] = False
        edge = np.sqrt(((points[point] - points[parent[point]]) ** 2).sum())
        tree.append((point, int(parent[point]), float(edge)))
        to_point = squares + squares[point] - 2 * (points @ points[point])
        nearer = left & (to_point < distance)
        distance[nearer], parent[nearer] = to_point[nearer], point
        point = int(np.argmin(np.where(left, distance, np.inf)))
    return tree


def _search_block(asked: pa.Table, block: pa.Table, best: int, percent: tuple[int, int] | None) -> pa.Table:
    """The best rows of one block for each anchor that was sent to it, by window."""
    found: list[tuple] = []
    if len(asked) and len(block):
        anchors, vectors = _matrix(asked["vector"]), _matrix(block["vector"])
        rows, ids = block["row"].to_numpy(), block["vec_id"].to_numpy()
        labels = block["label"].to_numpy()
        lengths = np.sqrt((vectors**2).sum(axis=1))
        largest = np.sqrt((anchors**2).sum(axis=1)).max() * lengths.max()
        if largest > EXACT:  # integers need more room than doubles give
            anchors, vectors = anchors.astype(np.int64), vectors.astype(np.int64)
        # Bounds are rounded numbers, so they are given a little room.
        room = 1 + largest * 1e-12
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        about = asked.select(["row", "vec_id", "label", "positives"]).to_pylist()
        for point, parent, edge in spanning_tree(anchors.astype(float)):
            anchor = about[point]
            allowed = labels == anchor["label"] if percent is None else labels != anchor["label"]
            allowed &= rows != anchor["row"]
            if point == parent:
                low = high = (vectors @ anchors[point]).astype(float)
            else:
                low, high = bounds[parent][0] - edge * lengths - room, bounds[parent][1] + edge * lengths + room
            windows = [_window(positive["score"], percent) for positive in anchor["positives"]]
            overlapping = np.zeros(len(rows), bool)
            for lowest, highest in windows:
                overlapping |= _may_be_best(low, high, allowed, lowest, highest, best)
            rescored = np.flatnonzero(overlapping)
            scores = vectors[rescored] @ anchors[point]
            low, high = low.copy(), high.copy()
            low[rescored] = high[rescored] = scores
            bounds[point] = low, high
            for place, (positive, (lowest, highest)) in enumerate(zip(anchor["positives"], windows)):
                inside = np.flatnonzero((scores >= lowest) & (scores <= highest) & allowed[rescored])
                first = inside[np.lexsort((ids[rescored[inside]], -scores[inside]))[:best]]
                of = (anchor["row"], place, anchor["vec_id"], positive["id"], positive["score"])
                found += [(*of, int(ids[rescored[i]]), int(scores[i])) for i in first]
    columns = list(zip(*found)) or [()] * 7
    names = ["row", "place", "anchor_id", "positive_id", "positive_score", "found_id", "score"]
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)


def _window(positive_score: int | None, percent: tuple[int, int] | None) -> tuple[float, float]:
    """The lowest and highest score wanted, as whole numbers."""
    if percent is None:
        return -np.inf, np.inf
    return -(-percent[0] * positive_score // 100), percent[1] * positive_score // 100


def _may_be_best(
    low: np.ndarray, high: np.ndarray, allowed: np.ndarray, lowest: float, highest: float, best: int
) -> np.ndarray:
    """Rows whose bounds overlap the window, above the worst of those sure to be the best."""
    sure = low[allowed & (low >= lowest) & (high <= highest)]
    if len(sure) >= best:
        lowest = np.partition(sure, len(sure) - best)[len(sure) - best]
    return allowed & (high >= lowest) & (low <= highest)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of doubles from lists of one length."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
