"""Stored tables that merges rewrite in part."""

from __future__ import annotations

from webhealth.sources import store
from webhealth.sources.store import PartitionedTable

SCHEMA = "name string, n bigint"


def rows(table):
    return {r["name"]: r["n"] for r in table.read().collect()}


def test_a_small_merge_leaves_other_parts_alone(spark, scratch_dir):
    table = PartitionedTable(spark, f"{scratch_dir}/t", ["name"], SCHEMA)
    assert rows(table) == {}
    first = {f"s{i}": i for i in range(300)} | {None: 7}
    table.merge(spark.createDataFrame(list(first.items()), SCHEMA))
    assert rows(table) == first and len(table.state()["folders"]) == store.LEAST_PARTS
    before = table.state()["folders"]
    batch = spark.createDataFrame([("s5", 50), ("s5b", 51), (None, 8)], SCHEMA)
    table.merge(batch)
    after = table.state()["folders"]
    assert 1 <= sum(after[p] != before[p] for p in before) <= 3
    expected = first | {"s5": 50, "s5b": 51, None: 8}
    assert rows(table) == expected
    table.merge(batch)
    assert rows(table) == expected and table.read().count() == len(expected)
    number = table.state()["number"]
    table.merge(batch.limit(0))
    assert table.state()["number"] == number


def test_rows_can_go_and_a_cut_state_is_skipped(spark, scratch_dir):
    table = PartitionedTable(spark, f"{scratch_dir}/t", ["name"], SCHEMA)
    table.merge(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    table.merge(spark.createDataFrame([("a",)], "name string"),
                lambda old, gone: old.join(gone, "name", "left_anti"))
    assert rows(table) == {"b": 2}
    # A state cut short on purpose, as a stopped run would leave it.
    store.write_marker(spark, f"{scratch_dir}/t/states/000000003", '{"parts": 16, "fold')
    assert rows(table) == {"b": 2}
    table.merge(spark.createDataFrame([("c", 3)], SCHEMA))
    assert rows(table) == {"b": 2, "c": 3} and table.state()["number"] == 4


def test_full_parts_are_split(spark, scratch_dir, monkeypatch):
    table = PartitionedTable(spark, f"{scratch_dir}/t", ["name"], SCHEMA)
    first = {f"s{i}": i for i in range(200)}
    table.merge(spark.createDataFrame(list(first.items()), SCHEMA))
    monkeypatch.setattr(store, "PART_BYTES", 10)
    table.merge(spark.createDataFrame([("s1", 0)], SCHEMA))
    table.merge(spark.createDataFrame([("s2", 0)], SCHEMA))
    assert table.state()["parts"] == 4 * store.LEAST_PARTS
    assert rows(table) == first | {"s1": 0, "s2": 0}
