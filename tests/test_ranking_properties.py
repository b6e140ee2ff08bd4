"""The distributed ranking operator agrees with plain (single-partition) windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordered_positions, row_number, with_value_ranks

values = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=values, partitions=st.sampled_from([1, 2, 3, 7]), descending=st.booleans(), nulls_last=st.booleans())
def test_value_ranks_match_windows(spark, data, partitions, descending, nulls_last):
    df = spark.createDataFrame(list(enumerate(data)), "id long, v long").repartition(partitions)
    c = F.col("v")
    if descending:
        key = c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    else:
        key = c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    plain = Window.orderBy(key)
    expected = {
        r["id"]: (r["r"], r["d"], r["p"])
        for r in df.select(
            "id",
            F.rank().over(plain).alias("r"),
            F.dense_rank().over(plain).alias("d"),
            F.percent_rank().over(plain).alias("p"),
        ).collect()
    }
    ranked = with_value_ranks(df, "v", descending=descending, nulls_last=nulls_last)
    got = {}
    for r in ranked.collect():
        pct = (r["rank"] - 1) / (r["rows"] - 1) if r["rows"] > 1 else 0.0
        got[r["id"]] = (r["rank"], r["dense_rank"], pct)
    assert set(got) == set(expected)
    for key_id, (rank, dense, pct) in expected.items():
        assert got[key_id][:2] == (rank, dense)
        assert abs(got[key_id][2] - pct) < 1e-12


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=values, partitions=st.sampled_from([1, 4, 9]))
def test_row_numbers_match_windows(spark, data, partitions):
    df = spark.createDataFrame(list(enumerate(data)), "id long, v long")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    expected = {r["id"]: r["n"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("n")).collect()}
    numbered = row_number(df.repartition(partitions), order, "n")
    got = {r["id"]: r["n"] for r in numbered.collect()}
    assert got == expected


def test_positions_with_weights(spark):
    df = spark.createDataFrame([(3, 2), (1, 5), (2, 1), (4, 10)], "k long, w long")
    got = {r["k"]: (r["_pos"], r["_before"], r["_total"]) for r in ordered_positions(df, [F.col("k")], weight="w", partitions=3).collect()}
    assert got == {1: (0, 0, 18), 2: (1, 5, 18), 3: (2, 6, 18), 4: (3, 8, 18)}


def test_one_hot_value_does_not_change_ranks(spark):
    # A third of the rows share one value: ranks of that value and around it stay exact.
    rows = [(i, 7) for i in range(300)] + [(1000 + i, i) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, v long")
    ranked = {r["id"]: (r["rank"], r["dense_rank"]) for r in with_value_ranks(df, "v").collect()}
    assert ranked[0] == (593, 593)  # 592 values 8..599 are larger
    assert ranked[1000 + 6] == (894, 594)  # 300 sevens and the 593 values 7..599 are larger


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    data=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 4))), min_size=1, max_size=50),
    descending=st.booleans(),
)
def test_partitioned_ranks_match_windows(spark, data, descending):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(data)], "id long, g string, v long")
    key = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    w = Window.partitionBy("g").orderBy(key)
    expected = {
        r["id"]: (r["r"], r["d"], r["n"])
        for r in df.select(
            "id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"),
            F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
        ).collect()
    }
    ranked = with_value_ranks(df, "v", descending=descending, nulls_last=True, partition_by=["g"])
    got = {r["id"]: (r["rank"], r["dense_rank"], r["rows"]) for r in ranked.collect()}
    assert got == expected
