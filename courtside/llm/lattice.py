"""Near-duplicate embeddings by hashing to cells of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.buckets import Forest, candidate_pairs, compare_in_buckets
from courtside.llm.components import connected_components
from courtside.llm.tables import read_table, stored

MIN_COSINE = 0.9
#: Tables, lattice points per table and key, extra cells probed per point, and length of a unit vector's image.
TABLES, POINTS, PROBES, SCALE = 12, 2, 3, 0.5


def neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its nearest neighbours."""
    pairs = [[(i, a), (j, b)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, pair in zip(whole, pairs, strict=True):
        for place, sign in pair:
            row[place] = sign
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])
    return np.concatenate([whole, halves])


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each row: the nearer one of the nearest in D8 and in D8 shifted by a half."""
    def nearest_even(x: np.ndarray) -> np.ndarray:
        rounded = np.round(x)
        rest = x - rounded
        worst = np.abs(rest).argmax(axis=1)
        odd = rounded.sum(axis=1) % 2 != 0
        rows = np.flatnonzero(odd)
        rounded[rows, worst[rows]] += np.where(rest[rows, worst[rows]] >= 0, 1, -1)
        return rounded

    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int = TABLES, points: int = POINTS, probes: int = PROBES,
                  scale: float = SCALE) -> np.ndarray:
    """Hashes of the cells in which each unit vector is entered, one row each.

    A table projects the vector at random to ``points`` points in eight dimensions.  The key is made of their
    nearest lattice points; further keys replace one of them by a neighbouring lattice point, the nearest
    neighbours first.
    """
    width, steps = units.shape[1], neighbour_steps()
    rng = np.random.default_rng(width)
    weights = rng.integers(1, 2**62, size=(points, 8)) | 1
    out = []
    for table in range(tables):
        keys, gains = [], []
        base = np.full(len(units), table * 1_000_003 + width, dtype=np.int64)
        for point in range(points):
            image = units @ rng.standard_normal((width, 8)) * scale
            home = nearest_lattice_point(image)
            base = base + (2 * home).astype(np.int64) @ weights[point]
            toward = (image - home) @ steps.T
            best = np.argpartition(-toward, min(probes, 239), axis=1)[:, :probes]
            gains.append(np.take_along_axis(toward, best, axis=1))
            keys.append((2 * steps).astype(np.int64)[best] @ weights[point])
        order = np.argsort(-np.concatenate(gains, axis=1), axis=1, kind="stable")[:, :probes]
        out += [base[:, None], base[:, None] + np.take_along_axis(np.concatenate(keys, axis=1), order, axis=1)]
    return np.concatenate(out, axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows in double precision; shorter ones are filled up with zeros."""
    width = max(map(len, vectors))
    return np.stack([np.pad(np.asarray(v, dtype=np.float64), (0, width - len(v))) for v in vectors])


def _first_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest cell that the vectors of each row of ``left`` and ``right`` share.  Cells of other tables never match."""
    left, right = (c.reshape(len(c), TABLES, 1 + PROBES) for c in (left, right))
    both = (left[..., :, None] == right[..., None, :]).any(axis=3)
    return np.where(both, left, np.iinfo(np.int64).max).min(axis=(1, 2))


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors with a cosine of ``min_cosine`` or more, gathered where they are found.

    ``vectors`` has one row (id, vector, copies) per different vector, all of them finite and not zero.  Vectors of
    different length are never near.  Pairs that meet in a lattice cell are verified in double precision; a pair
    at a cosine of 0.9 meets with a chance of over 99 %, and a nearer one is hardly ever missed.

    Returns rows (id, near_id, others).  The ``others`` of an id sum up to the copies of all vectors near it: a pair that meets
    in several cells is counted in the first.  ``near_id`` links the same ids as the pairs do, but with one row per id and
    unit of work, so that a large group of near vectors gives no row for every pair.
    """
    def entered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in batch.groupby(batch["vector"].map(len)):
                units = _matrix(group["vector"])
                yield group.assign(cells=[*lattice_cells(units / np.linalg.norm(units, axis=1, keepdims=True))])

    def compare(groups: pd.DataFrame) -> pd.DataFrame:
        units, cells, bucket = _matrix(groups["vector"]), np.stack(groups["cells"]), groups["bucket"].to_numpy()
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        width, copies = groups["vector"].map(len).to_numpy(), groups["copies"].to_numpy()
        ids, own = np.unique(groups["id"].to_numpy(), return_inverse=True)
        forest, others = Forest(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for i, j in candidate_pairs(groups):
            near = (np.einsum("ij,ij->i", units[i], units[j]) >= min_cosine) & (width[i] == width[j])
            i, j = i[near], j[near]
            first = _first_shared(cells[i], cells[j]) == bucket[i]
            i, j = i[first], j[first]
            np.add.at(others, own[i], copies[j])
            np.add.at(others, own[j], copies[i])
            apart = forest.apart(own[i], own[j])
            forest.join(own[i[apart]], own[j[apart]])
        linked = others > 0
        return pd.DataFrame({"id": ids[linked], "near_id": ids[forest.root[linked]], "others": others[linked]})

    placed = stored(vectors.mapInPandas(entered, "id long, vector array<double>, copies long, cells array<long>"), "lattice-cells")
    cells = placed.select("id", F.explode(F.array_distinct("cells")).alias("bucket"))
    shared = cells.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    rows = cells.join(shared, "bucket").join(placed, "id")
    return compare_in_buckets(rows, compare, "id long, near_id long, others long")


def near_duplicates(table: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``table`` (vec_id, embedding): ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` is the number of other vectors with a cosine of ``min_cosine`` or more, and ``component_id`` the
    smallest ``vec_id`` that can be reached over such links.  Equal vectors are collapsed before the search and
    counted as often as they occur.  Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing, and neither do rows without an id.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull())
    rows = table.select("vec_id", F.when(usable, vector).alias("vector")).withColumn("digest", F.xxhash64("vector"))
    classes = stored(rows.where("vector is not null").groupBy("digest", "vector")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    near = stored(near_vectors(classes.select("id", "vector", "copies"), min_cosine), "near-vectors")
    links = near.groupBy("id").agg(F.sum("others").alias("others"))
    components = connected_components(near.select(F.col("id").alias("left_id"), F.col("near_id").alias("right_id")))
    reached = (classes.join(links, "id", "left").join(components, "id", "left")
               .select("digest", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return (rows.join(reached, ["digest", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
