"""Property tests: results do not depend on partitioning or batch order; sums and symmetry hold."""

from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.operators import current, distribution, leaders, selection
from courtside.plans import jobs
from tests.conftest import rows_of

SETTINGS = settings(max_examples=4, deadline=None)


@SETTINGS
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=1000))
def test_choices_do_not_depend_on_partitioning(spark, small_folder, parts, seed):
    from pyspark.sql import functions as F
    deliveries = spark.read.parquet(f"{small_folder}/season_totals.parquet")
    shuffled = deliveries.orderBy(F.rand(seed)).repartition(parts)
    base = current.current_totals(deliveries)
    moved = current.current_totals(shuffled)
    assert rows_of(base.collect()) == rows_of(moved.collect())
    metrics_rows = jobs.player_metrics(spark, small_folder)
    spread = metrics_rows.repartition(parts)
    assert rows_of(selection.latest_season(metrics_rows).collect()) == rows_of(selection.latest_season(spread).collect())
    assert rows_of(leaders.qualified_shooters(metrics_rows, by_season=True).collect()) == \
        rows_of(leaders.qualified_shooters(spread, by_season=True).collect())


@SETTINGS
@given(values=st.lists(st.floats(min_value=0, max_value=60, allow_nan=False), min_size=1, max_size=40))
def test_histogram_counts_sum_to_rows(spark, values):
    df = spark.createDataFrame([(2023, v, 1.0) for v in values], "season int, pts double, g double")
    hist = distribution.ppg_histogram(df).collect()
    assert sum(r.n for r in hist) == len(values)
    assert len(hist) == (1 if min(values) == max(values) else 30)


@SETTINGS
@given(values=st.lists(st.tuples(*[st.integers(min_value=0, max_value=50)] * 5), min_size=2, max_size=30))
def test_correlation_is_symmetric(spark, values):
    df = spark.createDataFrame([tuple(float(x) for x in v) for v in values],
                               "pts double, trb double, ast double, stl double, blk double")
    r = {(x.a, x.b): x.r for x in distribution.correlations(df).collect()}
    for (a, b), v in r.items():
        assert v == r[(b, a)]
        if a == b:
            assert v in (None, 1.0)
