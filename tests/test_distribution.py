"""Distribution edge cases: histogram bins, correlations, density."""

import math

import pytest

from courtside.operators import distribution


def rows(spark, values, season=2023):
    return spark.createDataFrame([(season, float(p), 1.0, float(p), float(p) % 3, 1.0, 2.0) for p in values],
                                 "season int, pts double, g double, trb double, ast double, stl double, blk double")


def test_histogram_puts_maximum_in_last_bin(spark):
    hist = distribution.ppg_histogram(rows(spark, [0, 1, 2, 3, 30])).orderBy("bin").collect()
    assert len(hist) == 30
    assert sum(r.n for r in hist) == 5
    assert hist[-1].n == 1 and hist[-1].hi == 30.0
    assert hist[0].lo == 0.0 and hist[0].n == 1


def test_histogram_of_constant_values_is_one_bin(spark):
    hist = distribution.ppg_histogram(rows(spark, [4, 4, 4])).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in hist] == [(1, 4.0, 4.0, 3)]


def test_histogram_of_empty_input_is_empty(spark):
    assert distribution.ppg_histogram(rows(spark, [1, 2]).limit(0)).count() == 0


def test_correlations_symmetric_unit_diagonal_and_null_for_constants(spark):
    out = {(r.a, r.b): r.r for r in distribution.correlations(rows(spark, [1, 2, 3, 5, 8])).collect()}
    assert len(out) == 25
    assert out[("pts", "pts")] == 1.0
    assert out[("pts", "ast")] == out[("ast", "pts")]
    assert out[("stl", "pts")] is None and out[("blk", "blk")] is None
    assert out[("pts", "trb")] == pytest.approx(1.0)


def test_correlations_of_one_row_are_null(spark):
    out = distribution.correlations(rows(spark, [3])).collect()
    assert len(out) == 25 and all(r.r is None for r in out)


def test_density_matches_brute_force(spark):
    import numpy as np
    values = np.array([1, 2, 2, 3, 3, 3, 4, 4, 5, 9], dtype=float)
    out = sorted(distribution.ppg_density(rows(spark, values.tolist())).collect(), key=lambda r: r.j)
    assert len(out) == 200
    h = values.std(ddof=1) * len(values) ** -0.2
    for r in out[::37]:
        expected = np.exp(-((r.x - values) / h) ** 2 / 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(expected, rel=1e-9)
        assert r.scaled == pytest.approx(expected * len(values) * (9 - 1) / 30, rel=1e-9)
    step = out[1].x - out[0].x
    assert 0.7 < sum(r.density for r in out) * step <= 1.0


def test_density_needs_two_distinct_values(spark):
    assert distribution.ppg_density(rows(spark, [2, 2, 2])).count() == 0


def test_quartiles_are_ordered(spark):
    q = distribution.minutes_quantiles(spark.createDataFrame([(2023, float(m)) for m in range(1, 401)],
                                                             "season int, mp double")).first()
    assert q.q25 <= q.q50 <= q.q75 and q.n_rows == 400
    assert abs(q.q50 - 200) <= 0.01 * 400 + 1


def test_exact_lower_median(spark):
    df = spark.createDataFrame([(2023, float(m)) for m in [5, 1, 4, 2]], "season int, mp double")
    assert distribution.median_minutes(df, exact=True).first().median_mp == 2.0
