"""Comparing the rows that share a bucket, in blocks of bounded size.

Near-duplicate search puts rows that may be alike under common bucket keys.  A bucket can be
large, so it is never gathered whole: its rows are dealt into blocks, each pair of blocks is one
unit of work, and the comparison is vectorised inside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["bucket", "low_block", "high_block"]


def compare_in_buckets(rows: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                       block_rows: int = 1024) -> DataFrame:
    """Apply ``compare`` to the rows of each bucket that holds two or more.

    ``rows`` has the columns ``bucket`` and ``id`` and whatever ``compare`` needs; an id stands in a
    bucket once.  ``compare`` gets a frame of whole groups, sorted by group, and finds its pairs with
    :func:`candidate_pairs`.  Every two rows of a bucket meet in exactly one group, and a group holds
    about ``2 * block_rows`` rows at most, however large the bucket is.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    blocks = F.ceil(F.col("bucket_rows") / block_rows).cast("int")
    dealt = (rows.join(sizes, "bucket")
             .withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low_block", F.least("block", "partner"))
             .withColumn("high_block", F.greatest("block", "partner"))
             .drop("bucket_rows", "blocks", "partner"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in _whole_groups(batches):
            yield compare(groups)

    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(run, schema)


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted batches so that no group is split between two frames."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[GROUP].to_numpy()
        last = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
        if rest and (last or (rest[-1][GROUP].iloc[-1].to_numpy() != keys[-1]).any()):
            yield pd.concat([*rest, batch[:last]], ignore_index=True)
            rest = []
        elif last:
            yield batch[:last].reset_index(drop=True)
        rest.append(batch[last:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def candidate_pairs(groups: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of every two rows that a group has to compare.

    A group made of one block compares all its rows; a group of two blocks compares across them.
    """
    keys = groups[GROUP].to_numpy()
    run = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
    across = (groups["low_block"] != groups["high_block"]).to_numpy()
    block = groups["block"].to_numpy()
    left = np.arange(len(run) - 1)
    step = 1
    while len(left):
        left = left[left + step < len(run)]
        left = left[run[left] == run[left + step]]
        meet = left[~across[left] | (block[left] != block[left + step])]
        if len(meet):
            yield meet, meet + step
        step += 1


class Forest:
    """Components within one frame, kept as a forest so that a group of n alike rows gives n - 1 links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return self.root[i] != self.root[j]

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
            open_ = self.apart(i, j)
            i, j = i[open_], j[open_]

    def links(self, ids: np.ndarray) -> pd.DataFrame:
        child = np.flatnonzero(self.root != np.arange(len(self.root)))
        return pd.DataFrame({"left_id": ids[child], "right_id": ids[self.root[child]]})
