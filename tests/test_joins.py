"""Lookup joins broadcast only a side whose size was checked."""

from attrition.operators.joins import join_lookup


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast(spark):
    big = spark.range(1000).selectExpr("id", "id % 2 as label")
    small = spark.createDataFrame([(0, 1.5), (1, 0.75)], "label long, weight double")
    out = join_lookup(big, small, "label", "left")
    assert "BroadcastHashJoin" in _plan(out)
    assert {r["label"]: r["weight"] for r in out.select("label", "weight").distinct().collect()} == {0: 1.5, 1: 0.75}


def test_side_over_the_bound_is_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).selectExpr("id", "id % 3 as label")
        small = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "label long, tag string")
        out = join_lookup(big, small, "label", "inner", max_rows=2)
        assert "BroadcastHashJoin" not in _plan(out)
        assert out.count() == 1000
        assert sorted(r["tag"] for r in out.select("tag").distinct().collect()) == ["a", "b", "c"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
