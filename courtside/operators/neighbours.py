"""The nearest neighbours of every point, exactly and without comparing all pairs.

Equal points have the same neighbours, so one of them asks for all.  A tree of median splits, learned from a sample, deals
the points into leaves.  A point's neighbours within its own leaf bound its distances, and only leaves whose bounding box is
within that bound are searched.  Inside a leaf, the points are cut into small blocks that are passed over in the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpointed

# Different points of a leaf and of a block inside it, and asking points that are searched for in one task.
LEAF_ROWS, BLOCK_ROWS, SEARCH_ROWS = 8000, 200, 50_000
# The splits are medians of a sample of at most this many points, and a leaf holds so many of them.
SAMPLE_ROWS, LEAF_SAMPLE = 50_000, 12


def _split_tree(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Dimension and median of every inner node, level by level; a node's children are 2i + 1 and 2i + 2."""
    splits, held = [], [points]
    for node in range(2**depth - 1):
        own = held[node]
        wide = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
        at = float(np.median(own[:, wide])) if len(own) else 0.0
        splits.append((wide, at))
        right = own[:, wide] > at if len(own) else np.zeros(0, dtype=bool)
        held += [own[~right], own[right]]
    return splits


def _leaf_sql(column: str, splits: list[tuple[int, float]], depth: int) -> str:
    """The number of a point's leaf, following one split on each level."""
    table = ", ".join(f"struct({d} AS d, {at!r}D AS at)" for d, at in splits)
    step = f"CAST(2 * node + 1 + IF({column}[splits[node].d] > splits[node].at, 1, 0) AS INT)"
    return (f"transform(array(array({table})), splits -> aggregate(sequence(1, {depth}), 0, (node, level) -> {step}))[0]"
            if depth else "0")


def _blocks(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Positions of the points, halved along the widest dimension until a block has at most ``rows``."""
    done, left = [], [np.arange(len(points))]
    while left:
        own = left.pop()
        if len(own) <= rows:
            done.append(own)
            continue
        along, middle = points[own, np.argmax(np.ptp(points[own], axis=0))], len(own) // 2
        order = np.argpartition(along, middle)
        left += [own[order[:middle]], own[order[middle:]]]
    return done


def _boxes(points: np.ndarray, blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([points[b].min(axis=0) for b in blocks]), np.array([points[b].max(axis=0) for b in blocks])


def _outside(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distances between a box, or a point as its own corners, and other boxes."""
    return (np.maximum(np.maximum(lows - high, low - highs), 0) ** 2).sum(axis=-1)


def _nearest(asked: np.ndarray, bound: np.ndarray, there: np.ndarray, ids: np.ndarray, count: int,
             rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``asked`` and in ``there`` and squared distances of the ``count`` nearest within each ``bound``.

    Equal distances are ordered by id.  Products of matrices tell roughly which points are near; the distances of those
    are then summed by dimension.
    """
    blocks, squares, out = _blocks(there, rows), (there ** 2).sum(axis=1), []
    lows, highs = _boxes(there, blocks)
    enough, most = max(4, math.ceil(2 * count / rows) + 1), max(1, 20_000 // rows)
    for own in _blocks(asked, rows):
        x, own_squares = asked[own], (asked[own] ** 2).sum(axis=1)[:, None]
        slack = 1e-12 * (1 + own_squares[:, 0] + squares.max())

        def rough(near: np.ndarray) -> np.ndarray:
            return own_squares + squares[near] - 2 * (x @ there[near].T)

        gaps = _outside(x.min(axis=0), x.max(axis=0), lows, highs)
        order, limit = np.argsort(gaps, kind="stable"), bound[own] * (1 + 1e-9) + slack
        first = np.concatenate([blocks[b] for b in order[:enough]])
        if len(first) >= count:
            limit = np.minimum(limit, np.partition(rough(first), count - 1, axis=1)[:, count - 1] + 2 * slack)
        order = order[gaps[order] <= limit.max()]
        for start in range(0, len(order), most):
            near = np.concatenate([blocks[b] for b in order[start:start + most]])
            at, other = np.nonzero(rough(near) <= limit[:, None])
            other = near[other]
            far = np.zeros(len(at))
            for d in range(x.shape[1]):
                far += (x[at, d] - there[other, d]) ** 2
            if start:
                at, other, far = (np.concatenate(pair) for pair in zip(kept, (at, other, far), strict=True))
            best = np.lexsort((ids[other], far, at))
            at, other, far = at[best], other[best], far[best]
            kept = at, other, far = tuple(v[np.arange(len(at)) - np.searchsorted(at, at) < count] for v in (at, other, far))
        if len(order):
            out.append((own[at], other, far))
    return tuple(np.concatenate(v) for v in zip(*out, strict=True)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def nearest_neighbours(points: DataFrame, count: int = 10, key: str = "player_id", column: str = "features_scaled") -> DataFrame:
    """``key``, ``rank``, ``similar_id`` and ``distance`` of the ``count`` nearest other points of each point.

    ``key`` is unique.  Distances are Euclidean, and equal ones are ranked by id.  With fewer other points, all are
    returned.  Of equal points only the ``count`` + 1 with the smallest ids can be among the neighbours of any point.
    """
    same = Window.partitionBy("point").orderBy("id")
    points = checkpointed(points.select(F.col(key).alias("id"), F.col(column).alias("point")).select(
        "id", "point", F.row_number().over(same).alias("copy"), F.first("id").over(same).alias("asked")))
    rows, different = points.agg(F.count("*"), F.count_if(F.col("copy") == 1)).first()
    if rows < 2:
        return points.sparkSession.createDataFrame([], f"{key} long, rank int, similar_id long, distance double")
    sample = np.array([r["point"] for r in points.where("copy = 1").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()])
    depth = max(0, math.ceil(math.log2(min(different / LEAF_ROWS, len(sample) / LEAF_SAMPLE))))
    dealt = points.where(F.col("copy") <= count + 1).withColumn("leaf", F.expr(_leaf_sql("point", _split_tree(sample, depth), depth)))
    boxes = dealt.groupBy("leaf").agg(*[F.array(*[f(F.col("point")[d]) for d in range(sample.shape[1])]).alias(name)
                                        for name, f in (("low", F.min), ("high", F.max))]).collect()
    # At most one box for each leaf of the tree, whose size the sample bounds.
    leaves, lows, highs = (np.array([b[c] for b in boxes]) for c in ("leaf", "low", "high"))
    wanted, block_rows = count + 1, BLOCK_ROWS

    def reached(group: pd.DataFrame) -> pd.DataFrame:
        """The leaves that each different point of a leaf has to search, and the bound of its distances."""
        there, asks = np.stack(group["point"]), group["copy"].to_numpy() == 1
        own = there[asks]
        at, _, far = _nearest(own, np.full(len(own), np.inf), there, group["id"].to_numpy(), wanted, block_rows)
        bound = np.full(len(own), np.inf)
        last = np.arange(len(at)) if len(there) >= wanted else np.zeros(0, int)
        np.maximum.at(filled := np.zeros(len(own)), at[last], far[last])
        bound = filled if len(last) else bound
        searched = [leaves[_outside(x, x, lows, highs) <= b * (1 + 1e-9) + 1e-12] for x, b in zip(own, bound, strict=True)]
        return pd.DataFrame({"asked": group["id"][asks].to_numpy(), "point": group["point"][asks].to_numpy(), "bound": bound, "leaf": searched})

    searches = checkpointed(dealt.groupBy("leaf").applyInPandas(reached, "asked long, point array<double>, bound double, leaf array<int>")) \
        .withColumn("leaf", F.explode("leaf"))
    load = searches.groupBy("leaf").agg(F.ceil(F.count("*") / SEARCH_ROWS).cast("int").alias("parts"))
    asking = searches.join(F.broadcast(load), "leaf").withColumn("part", F.pmod(F.xxhash64("asked"), F.col("parts")).cast("int"))
    held = dealt.join(F.broadcast(load), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def nearest(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"asked": [], "similar_id": [], "distance": []})
        ids = held["id"].to_numpy()
        at, other, far = _nearest(np.stack(asking["point"]), asking["bound"].to_numpy(), np.stack(held["point"]), ids, wanted, block_rows)
        return pd.DataFrame({"asked": asking["asked"].to_numpy()[at], "similar_id": ids[other], "distance": np.sqrt(far)})

    found = asking.select("leaf", "part", "asked", "point", "bound").groupBy("leaf", "part").cogroup(
        held.select(F.col("leaf").alias("_leaf"), F.col("part").alias("_part"), "id", "point").groupBy("_leaf", "_part")) \
        .applyInPandas(nearest, "asked long, similar_id long, distance double")
    near = found.groupBy("asked").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "similar_id"))), 1, wanted).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["similar_id"] != F.col("id")), 1, count)
    return points.select("id", "asked").join(near, "asked").select(F.col("id").alias(key), F.posexplode(others).alias("at", "other")) \
        .select(key, (F.col("at") + 1).alias("rank"), "other.similar_id", "other.distance")
