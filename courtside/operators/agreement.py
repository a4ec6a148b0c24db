"""Agreement between groupings of the same rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpointed


def _pairs(n: Column) -> Column:
    """How many pairs n rows make."""
    return n.cast("double") * (n - 1) / 2


def adjusted_rand(rows: DataFrame, labels: list[str]) -> DataFrame:
    """The adjusted Rand index of every two label columns: ``first`` and ``second`` (positions from 1), ``n`` and ``agreement``.

    It is 1 for equal groupings, whatever their labels, and about 0 for unrelated ones.  All tables of common members are
    counted in one aggregation; what follows has one row for each two groups.
    """
    both = [F.struct(F.lit(i + 1).alias("first"), F.lit(j + 1).alias("second"), F.col(labels[i]).alias("a"), F.col(labels[j]).alias("b"))
            for i, j in combinations(range(len(labels)), 2)]
    cells = checkpointed(rows.select(F.inline(F.array(*both))).groupBy("first", "second", "a", "b").agg(F.count("*").alias("size")))

    def summed(groups: list[str], name: str) -> DataFrame:
        return cells.groupBy("first", "second", *groups).agg(F.sum("size").alias("size")) \
            .groupBy("first", "second").agg(F.sum(_pairs(F.col("size"))).alias(name), F.sum("size").alias("n"))

    joined = summed(["a", "b"], "common").join(summed(["a"], "of_a").drop("n"), ["first", "second"]) \
        .join(summed(["b"], "of_b").drop("n"), ["first", "second"])
    expected = F.coalesce(F.try_divide(F.col("of_a") * F.col("of_b"), _pairs(F.col("n"))), F.lit(0.0))
    agreement = F.try_divide(F.col("common") - expected, (F.col("of_a") + F.col("of_b")) / 2 - expected)
    return joined.select("first", "second", "n", F.coalesce(agreement, F.lit(1.0)).alias("agreement"))
