"""Distributions of a season: medians, quantiles, histograms, density and correlations.

Group statistics are partial aggregations (map-side combine), so a hot season
costs no more than a cold one.  Per-group bounds (histogram ranges) are joined
back to the lines; adaptive execution broadcasts them once their measured size
is small, and otherwise splits skewed partitions of the shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.cleaning import DEFAULT_SEASON, ELIGIBLE_CTE
from courtside.operators.leaders import approx_median, exact_lower_median

# Number of equal-width bins of a points-per-game histogram.
HIST_BINS = 30
# Number of grid points of the density curve.
DENSITY_POINTS = 200
# Box-score totals correlated with each other.
CORRELATION_STATS = ("pts", "trb", "ast", "stl", "blk")
# Quartiles of the minutes report.
QUARTILES = (0.25, 0.5, 0.75)


def points_per_game(rows: DataFrame) -> Column:
    """``pts / g`` of a line (eligible lines have more than ten games)."""
    return F.try_divide(F.col("pts"), F.col("g"))


def median_minutes(rows: DataFrame, relative_error: float = 0.01, exact: bool = False) -> DataFrame:
    """Per season: number of lines and the (approximate or exact lower) median of minutes."""
    median = exact_lower_median("mp") if exact else approx_median("mp", relative_error)
    return rows.groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"),
                                      median.cast("double").alias("median_mp"))


def minutes_quantiles(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per season: number of lines and approximate quartiles of minutes."""
    q = F.percentile_approx("mp", list(QUARTILES), int(round(1 / relative_error)))
    return rows.groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")) \
        .select("season", "n_rows", *[F.col("_q")[i].cast("double").alias(f"q{int(p * 100)}")
                                      for i, p in enumerate(QUARTILES)])


def ppg_histogram(rows: DataFrame, keys: list[str] = ("season",), bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram of points per game over each group's observed range.

    Bins are half-open except the last, which holds the maximum; empty bins are
    returned with n = 0; a group whose values are all equal gets one bin.
    """
    keys = list(keys)
    values = rows.select(*keys, points_per_game(rows).alias("ppg"))
    bounds = values.groupBy(*keys).agg(F.min("ppg").alias("lo_all"), F.max("ppg").alias("hi_all"))
    width = (F.col("hi_all") - F.col("lo_all")) / bins
    # The bounds are one row per group; adaptive execution measures them at run
    # time and broadcasts them, so the lines are not shuffled by season.
    binned = values.join(bounds, keys).select(
        *keys,
        F.when(F.col("hi_all") > F.col("lo_all"),
               F.least(F.floor((F.col("ppg") - F.col("lo_all")) / width) + 1, F.lit(bins)))
        .otherwise(F.lit(1)).cast("int").alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(
        *keys, "lo_all", "hi_all",
        F.explode(F.when(F.col("hi_all") > F.col("lo_all"), F.sequence(F.lit(1), F.lit(bins)))
                  .otherwise(F.array(F.lit(1)))).alias("bin"))
    lo = F.when(F.col("hi_all") > F.col("lo_all"), F.col("lo_all") + (F.col("bin") - 1) * width) \
        .otherwise(F.col("lo_all"))
    hi = F.when(F.col("hi_all") > F.col("lo_all"), F.col("lo_all") + F.col("bin") * width) \
        .otherwise(F.col("hi_all"))
    return grid.join(counts, keys + ["bin"], "left").select(
        *keys, "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def ppg_density(rows: DataFrame, points: int = DENSITY_POINTS, hist_bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density of points per game on an even grid over the observed range.

    Bandwidth is Scott's rule, sample deviation times n^(-1/5).  ``scaled``
    overlays the histogram: density * n * bin width.  The four statistics are
    one aggregation brought to the driver.  Equal values are then counted, and each
    different value contributes to every grid point with its count as weight: quotients
    of points and games repeat, so the grid is laid out for far fewer rows than there
    are lines.  Fewer than two distinct values give no rows.
    """
    values = rows.select(points_per_game(rows).alias("ppg"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("ppg").alias("lo"), F.max("ppg").alias("hi"),
                       F.stddev_samp("ppg").alias("sd")).first()
    schema = "j int, x double, density double, scaled double"
    if not stats["sd"]:
        return rows.sparkSession.createDataFrame([], schema)
    n, lo, hi, sd = stats["n"], stats["lo"], stats["hi"], stats["sd"]
    h = sd * n ** -0.2
    x = F.lit(lo) + F.col("j") * F.lit(hi - lo) / F.lit(points - 1)
    kernel = F.exp(-F.pow((x - F.col("ppg")) / F.lit(h), 2) / 2)
    weighted = values.groupBy("ppg").agg(F.count(F.lit(1)).alias("lines"))
    sums = weighted.select("ppg", "lines", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j")) \
        .groupBy("j").agg(F.sum(kernel * F.col("lines")).alias("k"))
    density = F.col("k") / F.lit(n * h * math.sqrt(2 * math.pi))
    return sums.select(F.col("j").cast("int").alias("j"), x.alias("x"), density.alias("density")) \
        .withColumn("scaled", F.col("density") * F.lit(n * (hi - lo) / hist_bins))


def correlations(rows: DataFrame, keys: list[str] = (), stats: tuple[str, ...] = CORRELATION_STATS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``stats`` (per group of ``keys``).

    One aggregation computes the sample covariances of the upper triangle and
    the sample deviations; the 25 rows are mirrored from it, so the matrix is
    exactly symmetric with a unit diagonal.  A constant column or fewer than two
    rows gives null.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(a).alias(f"_sd_{a}") for a in stats]
    aggs += [F.covar_samp(a, b).alias(f"_cov_{a}_{b}")
             for i, a in enumerate(stats) for b in stats[i + 1:]]
    grouped = rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)
    pairs = []
    for i, a in enumerate(stats):
        for j, b in enumerate(stats):
            sd_a, sd_b = F.col(f"_sd_{a}"), F.col(f"_sd_{b}")
            defined = (F.col("_n") >= 2) & (sd_a > 0) & (sd_b > 0)
            if i == j:
                r = F.when(defined, F.lit(1.0))
            else:
                lo_, hi_ = (a, b) if i < j else (b, a)
                r = F.when(defined, F.col(f"_cov_{lo_}_{hi_}") / (sd_a * sd_b))
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.cast("double").alias("r")))
    return grouped.select(*keys, F.inline(F.array(*pairs)))


def _corr_sql(keys: str) -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""SELECT {sel}x.a, y.a AS b,
  CASE WHEN count(*) >= 2 AND stddev_samp(x.v) > 0 AND stddev_samp(y.v) > 0
       THEN CASE WHEN x.a = y.a THEN 1.0 ELSE covar_samp(x.v, y.v) / (stddev_samp(x.v) * stddev_samp(y.v)) END
  END AS r
FROM (UNPIVOT (SELECT seas_id, {sel}pts, trb, ast, stl, blk FROM src) ON pts, trb, ast, stl, blk INTO NAME a VALUE v) x
JOIN (UNPIVOT (SELECT seas_id, pts, trb, ast, stl, blk FROM src) ON pts, trb, ast, stl, blk INTO NAME a VALUE v) y
  USING (seas_id)
GROUP BY {sel}x.a, y.a"""


# DuckDB SQL bodies; ``src`` is the input relation.
CORRELATION_BODY = _corr_sql("")
CORRELATION_BY_SEASON_BODY = _corr_sql("season")
MEDIAN_EXACT_BODY = "SELECT season, count(*) AS n_rows, quantile_disc(mp, 0.5) AS median_mp FROM src GROUP BY season"
HISTOGRAM_BODY_TEMPLATE = """v AS (SELECT {keys_c}pts / g AS ppg FROM src),
b AS (SELECT {keys_c}min(ppg) AS lo_all, max(ppg) AS hi_all FROM v {group}),
binned AS (SELECT {v_keys_c}CASE WHEN hi_all > lo_all
             THEN least(floor((ppg - lo_all) / ((hi_all - lo_all) / 30)) + 1, 30) ELSE 1 END AS bin
           FROM v {join_b}),
counts AS (SELECT {keys_c}bin, count(*) AS n FROM binned GROUP BY {keys_c}bin),
grid AS (SELECT b.*, unnest(CASE WHEN hi_all > lo_all THEN range(1, 31) ELSE [1] END) AS bin FROM b)
SELECT {g_keys_c}CAST(grid.bin AS INTEGER) AS bin,
  CASE WHEN hi_all > lo_all THEN lo_all + (grid.bin - 1) * ((hi_all - lo_all) / 30) ELSE lo_all END AS lo,
  CASE WHEN hi_all > lo_all THEN lo_all + grid.bin * ((hi_all - lo_all) / 30) ELSE hi_all END AS hi,
  coalesce(counts.n, 0) AS n
FROM grid LEFT JOIN counts ON grid.bin = counts.bin {count_join}"""
HISTOGRAM_BODY = HISTOGRAM_BODY_TEMPLATE.format(
    keys_c="", group="", v_keys_c="", join_b=", b", g_keys_c="", count_join="")
HISTOGRAM_BY_SEASON_BODY = HISTOGRAM_BODY_TEMPLATE.format(
    keys_c="season, ", group="GROUP BY season", v_keys_c="v.season, ", join_b="JOIN b USING (season)",
    g_keys_c="grid.season, ", count_join="AND grid.season = counts.season")
DENSITY_BODY = """v AS (SELECT pts / g AS ppg FROM src),
s AS (SELECT count(*) AS n, min(ppg) AS lo, max(ppg) AS hi, stddev_samp(ppg) AS sd,
             stddev_samp(ppg) * pow(count(*), -0.2) AS h FROM v),
grid AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 199 AS x, n, h, lo, hi
         FROM s, range(0, 200) t(j) WHERE sd > 0)
SELECT grid.j, grid.x,
  sum(exp(-pow((grid.x - v.ppg) / grid.h, 2) / 2)) / (any_value(grid.n) * any_value(grid.h) * sqrt(2 * pi())) AS density,
  sum(exp(-pow((grid.x - v.ppg) / grid.h, 2) / 2)) / (any_value(grid.n) * any_value(grid.h) * sqrt(2 * pi()))
    * any_value(grid.n) * (any_value(grid.hi) - any_value(grid.lo)) / 30 AS scaled
FROM grid, v GROUP BY grid.j, grid.x"""

_SEASON_SRC = f"WITH {ELIGIBLE_CTE}, src AS (SELECT * FROM eligible WHERE season = {DEFAULT_SEASON})"
_ALL_SRC = f"WITH {ELIGIBLE_CTE}, src AS (SELECT * FROM eligible)"
# DuckDB SQL statements.
MEDIAN_MINUTES_EXACT_SQL = f"{_SEASON_SRC} {MEDIAN_EXACT_BODY}"
PPG_HISTOGRAM_SQL = f"{_SEASON_SRC}, {HISTOGRAM_BODY}"
PPG_HISTOGRAM_BY_SEASON_SQL = f"{_ALL_SRC}, {HISTOGRAM_BY_SEASON_BODY}"
PPG_DENSITY_SQL = f"{_SEASON_SRC}, {DENSITY_BODY}"
CORRELATION_MATRIX_SQL = f"{_SEASON_SRC} {CORRELATION_BODY}"
CORRELATION_BY_SEASON_SQL = f"{_ALL_SRC} {CORRELATION_BY_SEASON_BODY}"
