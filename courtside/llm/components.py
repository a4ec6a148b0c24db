"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph that ``links`` (left_id, right_id) spans.

    Returns one row per linked id: ``id`` and ``component_id``, the smallest id that can be
    reached from it.  Ids without a link are absent, and self-links and null ids are ignored.

    Every round points each id's larger neighbours at its smallest neighbour, then each id's
    smaller neighbours at the smallest of them.  The rounds end when every id hangs directly
    on its component's smallest id; their number grows with the logarithm of the graph's size.
    """
    stars = stored(_downward(links.select(F.col("left_id").alias("high"), F.col("right_id").alias("low"))), "links")
    state = _state(stars)
    while True:
        stars = stored(_small_star(_large_star(stars)), "stars")
        previous, state = state, _state(stars)
        if state == previous:
            found = stars.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
            return found.unionByName(found.select(F.col("component_id").alias("id"), "component_id").distinct())


def _downward(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return (pairs.where("high <> low")
            .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct())


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("neighbour")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("high").alias("neighbour")))
    smallest = both.groupBy("node").agg(F.least(F.min("neighbour"), F.col("node")).alias("smallest"))
    return _downward(both.join(smallest, "node").where("neighbour > node")
                     .select(F.col("neighbour").alias("high"), F.col("smallest").alias("low")))


def _small_star(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = stars.join(smallest, "high").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return _downward(moved.unionByName(smallest.select("high", F.col("smallest").alias("low"))))
