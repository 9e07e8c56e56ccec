"""Test that table writes are atomic, and idempotent when given a change ID."""

import pytest

from tests.support.compare import assert_rows_equal, create_df, get_executed_plan
from tidemark.sources.buckets import NUM_BUCKETS_CONF_KEY, Buckets


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key int, value string")


def test_reading_missing_table_raises_unless_schema_is_given(store):
    with pytest.raises(FileNotFoundError):
        store["t"].read()
    assert (
        store["t"].read_or_empty("a int").dtypes == [("a", "int")]
        and store.table_names() == []
    )


def test_appends_are_deduplicated_by_change_id(spark, store):
    for change_id in (None, None, "load", "load"):
        store["t"].append(create_key_value_df(spark, (1, "a")), change_id)
    assert store.row_counts() == {"t": 3}


def test_append_resolves_columns_by_name_or_position(spark, store):
    table = store["t"]
    table.reset("key bigint, value string")
    table.append(create_df(spark, [(1, "a")], "x int, y string"), by_position=True)
    table.append(create_df(spark, [(True, 2)], "extra boolean, key bigint"))
    assert_rows_equal(table.read(), [(1, "a", None), (2, None, True)])
    with pytest.raises(TypeError, match="key"):
        table.append(create_df(spark, [("3",)], "key string"))


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store["t"]
    table.append(create_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().selectExpr(
                "key", "string(raise_error('made-up failure')) AS value"
            ),
            "load",
        )
    assert_rows_equal(table.read(), [(1, "a")])
    assert table.change_ids() == []


def test_upsert_rewrites_only_affected_folders(spark, store):
    table = store["t"]
    table.upsert(create_key_value_df(spark, (1, "a"), (2, "b")), ["key"])
    table.upsert(create_key_value_df(spark, (3, "c")), ["key"])
    snapshot = table.read()
    table.upsert(create_key_value_df(spark, (2, "new"), (4, "d")), ["key"])
    assert_rows_equal(table.read(), [(1, "a"), (2, "new"), (3, "c"), (4, "d")])
    assert len(table.unused_folders()) == 1
    assert_rows_equal(snapshot, [(1, "a"), (2, "b"), (3, "c")])


def test_compact_preserves_rows_and_change_ids_and_reset_clears_them(spark, store):
    table = store["t"]
    for key in range(3):
        table.append(create_key_value_df(spark, (key, "a")), f"load-{key}")
    table.compact()
    assert (
        table.read().count(),
        len(table.read().inputFiles()),
        len(table.change_ids()),
    ) == (3, 1, 3)
    table.reset("key int, at timestamp_ntz")
    assert (table.read().count(), table.change_ids()) == (0, [])
    assert table.read().dtypes == [("key", "int"), ("at", "timestamp_ntz")]


def test_partitioned_read_uses_partition_pruning(spark, store):
    store["t"].replace(
        create_key_value_df(spark, (1, "a"), (2, "b")), partition_by=["key"]
    )
    store["t"].append(create_key_value_df(spark, (2, "c")))
    filtered = store["t"].read().where("key = 2")
    assert "PartitionFilters: [isnotnull(key" in get_executed_plan(filtered)
    assert_rows_equal(filtered, [(2, "b"), (2, "c")])


def test_latest_stream_change_id_is_a_high_water_mark(spark, store):
    for change_id in (
        "a#0",
        "load",
        "a#1",
        "b#0",
        "a#10",
        "a#0",
        "a#2",
        "a#10",
        "b#0",
        "load",
    ):
        store["t"].append(create_key_value_df(spark, (1, "a")), change_id)
    assert (store["t"].read().count(), store["t"].change_ids()) == (
        5,
        ["load", "b#0", "a#10"],
    )


def test_replace_overwrites_only_selected_partitions(spark, store):
    table = store["t"]
    table.replace(
        create_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")), partition_by=["key"]
    )
    table.replace(
        create_key_value_df(spark, (2, "new")),
        partition_by=["key"],
        only={"key=2", "key=3"},
    )
    assert_rows_equal(table.read(), [(1, "a"), (2, "new")])
    assert_rows_equal(table.read({"key=1", "key=3"}), [(1, "a")])
    assert sorted(folder.rpartition("/")[2] for folder in table.unused_folders()) == [
        "key=2",
        "key=3",
    ]
    with pytest.raises(ValueError, match="partitioned by"):
        table.replace(
            create_key_value_df(spark), partition_by=["value"], only={"value=a"}
        )


def test_bucket_count_is_fixed_at_table_creation(spark, store):
    spark.conf.set(NUM_BUCKETS_CONF_KEY, "5")
    try:
        Buckets.of("key", store["t"]).append(
            store["t"], create_key_value_df(spark, (1, "a"))
        )
    finally:
        spark.conf.unset(NUM_BUCKETS_CONF_KEY)
    assert (
        Buckets.of("key", store["t"]).n_buckets
        == 5
        != Buckets.of("key", store["new"]).n_buckets
    )
