"""Playing-style clustering: feature vectors, standardisation and k-means.

The data side stays distributed: statistics, assignments and centroid
updates are aggregations over the players.  Only model-sized values (seven
means and deviations, k centroids, one cost) reach the driver, as MLlib does.

k-means starts from MLlib's k-means|| centres and is then refined with Lloyd
steps until no assignment changes, so every player sits at its nearest centroid
and every centroid is the mean of its members.  Each step is one pass over blocks
of points, which fits for several k share.  Clusters are renumbered in lexicographic order of their centroids,
which makes the numbering independent of MLlib's arbitrary order.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from courtside.columns import FEATURES
from courtside.functions.parsing import quoted
from courtside.operators.selection import SELECTION_CTE

# Number of playing styles and the seed of the initial fit.
STYLES = 6
SEED = 42
# Range of k explored by the elbow curve.
ELBOW_KS = range(2, 15)
# Lloyd refinement stops when no centroid coordinate moves more than this.
REFINE_TOLERANCE = 1e-9
# Larger tables need more steps; this bound only ends a fit that never settles.
REFINE_MAX_STEPS = 2000


def feature_vectors(features: DataFrame, columns: list[str] = FEATURES, key: str = "player") -> DataFrame:
    """``key`` and ``features_raw``: the feature columns packed in order into an array."""
    return features.select(key, F.array(*[F.col(c).cast("double") for c in columns]).alias("features_raw"))


@dataclass
class Standardizer:
    """Per-position mean and sample deviation of a vector column."""

    means: list[float]
    deviations: list[float | None]

    @classmethod
    def fit(cls, df: DataFrame, column: str = "features_raw", size: int = len(FEATURES)) -> "Standardizer":
        """Learn the statistics in one aggregation (map-side combined)."""
        row = df.agg(*[F.avg(F.col(column)[i]).alias(f"m{i}") for i in range(size)],
                     *[F.stddev_samp(F.col(column)[i]).alias(f"s{i}") for i in range(size)]).first()
        return cls([row[f"m{i}"] for i in range(size)], [row[f"s{i}"] for i in range(size)])

    def transform(self, df: DataFrame, column: str = "features_raw", output: str = "features_scaled") -> Column:
        """``(x - mean) / sd`` per position, 0 where the deviation is 0 or undefined."""
        parts = []
        for i, (m, s) in enumerate(zip(self.means, self.deviations)):
            if s is None or s == 0 or m is None:
                parts.append(F.lit(0.0))
            else:
                parts.append((F.col(column)[i] - F.lit(m)) / F.lit(s))
        return F.array(*parts).alias(output)


def standardize_features(vectors: DataFrame, key: str = "player") -> DataFrame:
    """``key`` and ``features_scaled``: each position centred and divided by its sample deviation."""
    scaler = Standardizer.fit(vectors)
    return vectors.select(key, scaler.transform(vectors))


def _squared_distance_sql(column: str, center: list[float]) -> str:
    c = quoted(column)
    return " + ".join(f"pow({c}[{j}] - ({float(v)!r}D), 2)" for j, v in enumerate(center))


def squared_distances(column: str, centers: list[tuple[int, list[float]]]) -> list[Column]:
    """Squared Euclidean distance of ``column`` to each center, as columns."""
    return [F.expr(_squared_distance_sql(column, center)) for _, center in centers]


def nearest(column: str, centers: list[tuple[int, list[float]]]) -> Column:
    """Struct ``(d2, cluster_id)`` of the nearest center; ties go to the smaller id.

    Built as one SQL expression: k x dims terms would otherwise cost thousands
    of driver round trips per fit step.
    """
    options = ", ".join(f"named_struct('d2', {_squared_distance_sql(column, center)}, 'cluster_id', {int(cid)})"
                        for cid, center in centers)
    return F.expr(f"array_min(array({options}))")


def assign_clusters(scaled: DataFrame, centers: list[tuple[int, list[float]]],
                    column: str = "features_scaled") -> DataFrame:
    """Adds ``cluster_id`` (nearest center, ties to the smaller id) and Euclidean ``distance``."""
    if not centers:
        return scaled.withColumns({"cluster_id": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    best = nearest(column, centers)
    return scaled.withColumn("_best", best).withColumns({
        "cluster_id": F.col("_best.cluster_id").cast("int"),
        "distance": F.sqrt(F.col("_best.d2")),
    }).drop("_best")


def _packed(data: DataFrame, column: str) -> DataFrame:
    """The vectors of ``column`` as blocks of doubles, one dimension after the other: a step then reads no single rows."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                points = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.record_batch([pa.array([points.T.tobytes()], pa.binary())], ["points"])

    return data.select(column).mapInArrow(pack, "points binary").coalesce(2 * data.sparkSession.sparkContext.defaultParallelism)


@dataclass
class _Step:
    """What one pass over the points tells of one set of centroids."""

    sizes: np.ndarray
    sums: np.ndarray
    cost: float = 0.0
    # Squared distance and position of the point that is farthest from its centroid.
    farthest: tuple[float, list[float]] = (-1.0, [])

    @classmethod
    def empty(cls, centers: np.ndarray) -> "_Step":
        return cls(np.zeros(len(centers)), np.zeros(centers.shape))

    def add_points(self, points: np.ndarray, centers: np.ndarray) -> None:
        """Count ``points``, one row per dimension, for their nearest centers; ties go to the first."""
        far = np.zeros((len(centers), points.shape[1]))
        for values, at in zip(points, centers.T, strict=True):
            far += (values - at[:, None]) ** 2
        nearest_one, least = far.argmin(axis=0), far.min(axis=0)
        self.add(_Step(np.bincount(nearest_one, minlength=len(centers)),
                       np.stack([np.bincount(nearest_one, values, len(centers)) for values in points], axis=1),
                       float(least.sum()), (float(least.max()), points[:, least.argmax()].tolist())))

    def add(self, other: "_Step") -> None:
        self.sizes, self.sums, self.cost = self.sizes + other.sizes, self.sums + other.sums, self.cost + other.cost
        self.farthest = max(self.farthest, other.farthest)


def _step(blocks: DataFrame, fits: list[np.ndarray]) -> list[_Step]:
    """One pass over the points for several sets of centroids at once.  A task returns its sums only."""
    dims = fits[0].shape[1]

    def summed(batches):
        steps = [_Step.empty(centers) for centers in fits]
        for batch in batches:
            for block in batch.column(0):
                points = np.frombuffer(block.as_py()).reshape(dims, -1)
                for step, centers in zip(steps, fits, strict=True):
                    step.add_points(points, centers)
        yield pa.record_batch([pa.array([pickle.dumps([vars(step) for step in steps])], pa.binary())], ["steps"])

    total = [_Step.empty(centers) for centers in fits]
    for row in blocks.mapInArrow(summed, "steps binary").collect():
        for step, part in zip(total, pickle.loads(row["steps"]), strict=True):
            step.add(_Step(**part))
    return total


def refine(blocks: DataFrame, fits: list[list[list[float]]], tolerance: float = REFINE_TOLERANCE,
           max_steps: int = REFINE_MAX_STEPS) -> list[list[list[float]]]:
    """Lloyd steps until centroids stop moving; an emptied cluster is re-seeded at the farthest point.

    All ``fits`` that still move share each pass over the ``blocks``.
    """
    current = [np.array(centers) for centers in fits]
    moving = list(range(len(fits)))
    for _ in range(max_steps):
        still = []
        for i, step in zip(moving, _step(blocks, [current[i] for i in moving]), strict=True):
            held = step.sizes[:, None] > 0
            updated = np.where(held, step.sums / np.maximum(step.sizes, 1)[:, None], step.farthest[1])
            if np.abs(updated - current[i]).max() > tolerance:
                still.append(i)
            current[i] = updated
        moving = still
        if not moving:
            return [centers.tolist() for centers in current]
    raise RuntimeError(f"{len(moving)} k-means fits still moved after {max_steps} steps")


def _dedupe(centers: list[list[float]]) -> list[list[float]]:
    seen, out = set(), []
    for c in centers:
        key = tuple(c)
        if key not in seen:
            seen.add(key)
            out.append(c)
    return out


def prepare_for_fit(scaled: DataFrame, column: str = "features_scaled", key: str = "player",
                    num_partitions: int | None = None) -> DataFrame:
    """Scaled features hash-partitioned on the key, sorted within partitions, persisted.

    Fixing the partitioning and row order makes the MLlib start independent of
    how the input happened to be split; persisting keeps the fit's iterations
    from recomputing the input.  Callers unpersist when done.
    """
    parts = num_partitions or int(scaled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return scaled.select(key, column).repartition(parts, key).sortWithinPartitions(key) \
        .withColumn("_features", array_to_vector(column)).persist(StorageLevel.MEMORY_AND_DISK)


def fit_prepared(data: DataFrame, ks: Sequence[int] = (STYLES,), seed: int = SEED, column: str = "features_scaled",
                 concurrency: int = 4) -> list[tuple[list[list[float]], float]]:
    """Fit centroids for each of ``ks`` on data from :func:`prepare_for_fit`: in lexicographic order, with their cost.

    The independent starts run as concurrent Spark jobs from a small thread pool.  Without rows there are no centroids.
    """
    if data.isEmpty():
        return [([], 0.0) for _ in ks]

    def start(k: int) -> list[list[float]]:
        model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=0).fit(data)
        return _dedupe([[float(v) for v in c] for c in model.clusterCenters()])

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        starts = list(pool.map(start, ks))
    blocks = _packed(data, column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = [sorted(centers) for centers in refine(blocks, starts)]
        return [(centers, step.cost) for centers, step in zip(fits, _step(blocks, [np.array(c) for c in fits]), strict=True)]
    finally:
        blocks.unpersist()


def fit_kmeans(scaled: DataFrame, k: int = STYLES, seed: int = SEED, column: str = "features_scaled",
               key: str = "player", num_partitions: int | None = None) -> list[list[float]]:
    """Fit k centroids; returned in lexicographic order (cluster ids 0..k-1)."""
    data = prepare_for_fit(scaled, column, key, num_partitions)
    try:
        return fit_prepared(data, [k], seed, column)[0][0]
    finally:
        data.unpersist()


def cluster_summary(scaled: DataFrame, centers: list[list[float]], column: str = "features_scaled") -> DataFrame:
    """Per centroid: ``cluster_id``, ``centroid``, member ``size`` and ``cost`` (sum of squared distances)."""
    assigned = assign_clusters(scaled, list(enumerate(centers)), column)
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.pow("distance", 2)).alias("cost"))
    table = scaled.sparkSession.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)], "cluster_id int, centroid array<double>")
    return table.join(stats, "cluster_id", "left").select(
        "cluster_id", "centroid", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))


def elbow_curve(scaled: DataFrame, ks=ELBOW_KS, seed: int = SEED, column: str = "features_scaled",
                key: str = "player", concurrency: int = 4) -> DataFrame:
    """One row per k: cost and lexicographically ordered centroids of a k-means fit.

    The features are prepared and persisted once, and all fits are refined in the same passes over them.
    """
    data = prepare_for_fit(scaled, column, key)
    try:
        fits = fit_prepared(data, list(ks), seed, column, concurrency)
    finally:
        data.unpersist()
    rows = [(int(k), cost, centers) for k, (centers, cost) in zip(ks, fits, strict=True)]
    return scaled.sparkSession.createDataFrame(rows, "k int, cost double, centroids array<array<double>>")


def silhouette(scaled: DataFrame, column: str = "features_scaled", cluster: str = "cluster_id",
               dims: int = len(FEATURES)) -> DataFrame:
    """Mean silhouette with squared Euclidean distance, and the number of non-empty clusters.

    The mean squared distance from x to the members of C is
    ``|x - mean(C)|^2 + var(C)`` (var summed over positions, population form),
    so one pass of per-cluster statistics replaces the all-pairs distances; for
    x's own cluster the mean over the other members scales that by
    ``n / (n - 1)``.  A player alone in its cluster scores 0.
    """
    stats = scaled.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(column)[j]).alias(f"m{j}") for j in range(dims)],
        *[F.var_pop(F.col(column)[j]).alias(f"v{j}") for j in range(dims)]).collect()
    if len(stats) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    centers = [(r[cluster], [r[f"m{j}"] for j in range(dims)]) for r in stats]
    spread = {r[cluster]: sum(r[f"v{j}"] for j in range(dims)) for r in stats}
    sizes = {r[cluster]: r["n"] for r in stats}
    mean_d = [d + F.lit(float(spread[cid])) for d, (cid, _) in zip(squared_distances(column, centers), centers)]
    own_n = F.element_at(F.create_map(*[x for cid, _ in centers for x in (F.lit(cid), F.lit(sizes[cid]))]),
                         F.col(cluster))
    big = F.lit(float("inf"))
    a_terms, b_terms = [], []
    for d, (cid, _) in zip(mean_d, centers):
        a_terms.append(F.when(F.col(cluster) == cid, d))
        b_terms.append(F.when(F.col(cluster) != cid, d).otherwise(big))
    own = F.coalesce(*a_terms)
    a = F.when(own_n > 1, own * own_n / (own_n - 1))
    b = F.least(*b_terms)
    s = F.when((own_n <= 1) | (F.greatest(a, b) == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return scaled.agg(F.avg(s).alias("silhouette")).select(
        "silhouette", F.lit(len(stats)).cast("int").alias("n_clusters"))


def _feature_sql(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{f}" for f in FEATURES)


# DuckDB SQL bodies over the clustering-input relation ``features``.
FEATURE_VECTORS_BODY = f"SELECT player, [{_feature_sql()}] AS features_raw FROM features"
STANDARDIZE_BODY = ("stats AS (SELECT " + ", ".join(
    f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES) + " FROM features)\n"
    "SELECT player, [" + ", ".join(
        f"CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END" for f in FEATURES)
    + "] AS features_scaled FROM features, stats")
FEATURE_VECTORS_SQL = f"WITH {SELECTION_CTE} {FEATURE_VECTORS_BODY}"
STANDARDIZE_FEATURES_SQL = f"WITH {SELECTION_CTE}, {STANDARDIZE_BODY}"
