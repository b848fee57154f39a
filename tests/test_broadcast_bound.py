"""Lookup tables are broadcast only within their row bound."""

from mercatus.functions.columns import broadcast_if_small


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_small_table_is_broadcast_and_large_is_not(spark, capsys):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(100)
        small = broadcast_if_small(spark.range(5), max_rows=5)
        assert sorted(r.id for r in small.collect()) == [0, 1, 2, 3, 4]
        assert "BroadcastHashJoin" in _plan(facts.join(small, "id"), capsys)
        large = broadcast_if_small(spark.range(6), max_rows=5)
        assert "BroadcastHashJoin" not in _plan(facts.join(large, "id"),
                                                capsys)
        assert facts.join(large, "id").count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
