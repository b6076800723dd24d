import random

import pytest

from cuadra.operators.ranks import value_at_rank


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    xs = [rng.randint(-500, 500) for _ in range(3000)] + [42] * 700 + [None] * 50
    return xs, spark.createDataFrame([(x,) for x in xs], "v int").repartition(6)


@pytest.mark.parametrize("k", [1, 2, 999, 1800, 2300, 3699, 3700])
def test_value_at_rank_matches_sorted_list(values, k):
    xs, df = values
    ordered = sorted(x for x in xs if x is not None)
    # A coarse sketch and a tiny driver band force several narrowing rounds.
    assert value_at_rank(df, "v", k, accuracy=50, max_band_rows=5) == ordered[k - 1]
    assert value_at_rank(df, "v", k) == ordered[k - 1]


def test_value_at_rank_out_of_range(values):
    _, df = values
    assert value_at_rank(df, "v", 0) is None
    assert value_at_rank(df, "v", 3701) is None


def test_value_at_rank_single_value_column(spark):
    df = spark.createDataFrame([(5,)] * 400 + [(None,)], "v int")
    assert value_at_rank(df, "v", 200, accuracy=20, max_band_rows=3) == 5


def test_dropped_by_pick_is_all_rows_but_one_per_key(spark):
    from collections import Counter

    from cuadra.operators.latest import dropped_by_pick, pick_per_key
    rows = ([("a", 1, "x")] * 3 + [("a", 2, "y"), ("a", 2, None), ("b", 5, "z"), ("c", None, "w"),
            ("c", None, "w"), ("c", 0, None), (None, 1, "n"), (None, 1, "n")]
            + [("hot", i % 7, str(i % 3)) for i in range(500)])
    df = spark.createDataFrame(rows, "k string, v int, p string").repartition(5)
    kept = [tuple(r) for r in pick_per_key(df, ["k"], ["v"]).collect()]
    dropped = [tuple(r) for r in dropped_by_pick(df, ["k"], ["v"]).collect()]
    # Every row is either the one kept for its key or dropped, with repeats counted.
    assert Counter(dropped) + Counter(kept) == Counter(rows)
    assert sorted((k for k, _, _ in kept), key=str) == sorted({r[0] for r in rows}, key=str)
    assert ("a", 2, "y") in kept and ("hot", 6, "2") in kept
    counted = {r[0]: (tuple(r[:3]), r[3]) for r in pick_per_key(df, ["k"], ["v"], count_as="n").collect()}
    assert {k: row for k, (row, _) in counted.items()} == {r[0]: r for r in kept}
    assert {k: n for k, (_, n) in counted.items()} == Counter(r[0] for r in rows)


def test_period_join_check_counts_each_line_once(spark):
    import os
    import tempfile

    from cuadra.plans.reconcile import period_join_check
    data = tempfile.mkdtemp(prefix="periods-")
    # Made up for the test: a period listed twice, a line without a period and a line
    # whose month has no period row.
    spark.createDataFrame([(202401,), (202402,), (202402,)], "periodo int") \
        .write.parquet(os.path.join(data, "periods.parquet"))
    spark.createDataFrame([("2024-01",), ("2024-02",), ("2024-02",), ("2024-03",), (None,)], "periodo string") \
        .write.parquet(os.path.join(data, "sales_mirror.parquet"))
    got = {r["variant"]: (r["lines"], r["matched"], r["alarm"]) for r in period_join_check(spark, data).collect()}
    assert got == {"as_stored": (5, 0, True), "formatted": (5, 3, True)}


def test_value_at_rank_with_two_values_above_the_bound(spark):
    df = spark.range(40_000).selectExpr("id div 20000 as v")
    assert [value_at_rank(df, "v", k) for k in (1, 20_000, 20_001, 40_000, 40_001)] == [0, 0, 1, 1, None]
