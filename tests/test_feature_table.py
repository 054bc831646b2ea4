"""The keyed feature table, with entries made up for the test."""

import datetime as dt

from pagetally.operators.feature_table import ENTRY, FeatureTable

T0 = dt.datetime(2026, 3, 2)


def entries(spark, *rows):
    """Rows of (key, feature, value, seconds, seq)."""
    return spark.createDataFrame([(k, f, v, T0 + dt.timedelta(seconds=s), None, n) for k, f, v, s, n in rows], ENTRY)


def values(df):
    return {(r.key, r.feature): r.value for r in df.collect()}


def test_later_writes_win_field_by_field(spark, scratch):
    table = FeatureTable(f"{scratch}/table", buckets=4)
    table.write(entries(spark, ("a", "x", "1", 5, 1), ("a", "y", "1", 5, 1), (None, "x", "9", 9, 9), ("b", "x", "1", 5, 2)), 0)
    later = entries(spark, ("a", "x", None, 6, 3), ("a", "y", "late", 4, 4), ("b", "x", "2", 5, 3))
    table.write(later, 1)
    expected = {("a", "x"): None, ("a", "y"): "1", ("b", "x"): "2"}
    assert values(table.read(spark)) == expected
    table.write(later, 1)  # a replayed write
    assert values(table.read(spark)) == expected
    table.compact(spark, 1)
    assert values(table.read(spark)) == expected
    table.write(entries(spark, ("c", "x", "3", 7, 5)), 2)
    assert values(table.read(spark)) == expected | {("c", "x"): "3"}


def test_a_lookup_reads_one_bucket(spark, scratch):
    table = FeatureTable(f"{scratch}/table", buckets=8)
    table.write(entries(spark, *[(f"user{i}", "x", str(i), i, i) for i in range(100)]), 0)
    found = table.read(spark, ["user7"])
    assert values(found) == {("user7", "x"): "7"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
