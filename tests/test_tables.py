"""Table commits are atomic, and an upsert writes only the affected rows."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error

from jobtide.operators import joins
from jobtide.schemas import INT, TEXT, struct
from jobtide.sources import buckets
from jobtide.sources.tables import KeyedTable, AppendOnlyTable
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.conftest import Stopped
from tests.made_up import make_df

SCHEMA = struct(key=TEXT, value=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, SCHEMA, pairs)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], True, compact_after=3
    )
    table.create(rows(("a", 1), ("b", 2), (None, 3), ("", 4)))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "absent"), SCHEMA, ["key"])
    assert (
        not table.exists() and table.read().schema == SCHEMA and table.read().isEmpty()
    )
    table.create()
    assert table.exists() and table.read().isEmpty()


def test_create_does_not_overwrite_existing_table(table, rows):
    table.create(rows(("z", 9)))
    assert table.read().count() == 4


def test_read_returns_latest_row_per_key(table, rows):
    table.upsert(rows(("a", 10), (None, 30), ("c", 50)))
    table.upsert(rows(("a", 11), ("b", 0), ("c", 0)), remove_if=col("value") == 0)
    assert collect_sorted_rows(table.read()) == [(None, 30), ("", 4), ("a", 11)]
    assert collect_sorted_rows(table.read(matching=rows((None, 0), ("b", 0)))) == [
        (None, 30)
    ]
    assert collect_sorted_rows(
        table.read(version=1, matching=rows((None, 0), ("b", 0)))
    ) == [(None, 3), ("b", 2)]


def test_upsert_writes_only_changed_rows_and_skips_empty_input(spark, table, rows):
    assert table.upsert(rows()) == 0 and table.version == 1
    assert table.upsert(rows(("a", 10))) == 1
    assert spark.read.parquet(str(max(Path(table.path).iterdir()))).count() == 1


def test_reads_are_snapshot_isolated(table, rows):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter(col("value") > 3))
    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_failed_write_is_not_visible_to_readers(table, rows, stop_at_write):
    original_rows = collect_sorted_rows(table.read())
    stop_at_write("table")
    with pytest.raises(Stopped):
        table.upsert(rows(("a", 10)))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", raise_error("lost").cast("int")))
    assert collect_sorted_rows(table.read()) == original_rows
    table.upsert(rows(("a", 10)))
    assert ("a", 10) in collect_sorted_rows(table.read())


def test_compaction_preserves_change_history(table, rows):
    for value in range(3):
        table.upsert(rows((f"new{value}", value)), label="step")
    assert len(table.superseded()) == 4
    assert not any(
        file.startswith(f"file://{superseded_dir}")
        for superseded_dir in table.superseded()
        for file in table.read().inputFiles()
    )
    assert table.read().count() == 7 and table.label == "step"
    assert collect_sorted_rows(table.changed_keys(since=2)) == [("new1",), ("new2",)]


def test_changed_keys_returns_none_across_overwrite(table, rows):
    table.replace(rows(("a", 1)))
    assert table.changed_keys(since=1) is None
    assert table.changed_keys(since=2).isEmpty()


def test_changed_rows_scans_only_deltas_in_version_range(table, rows):
    table.upsert(rows(("a", 10), ("c", 50)))
    table.upsert(rows(("a", 11), (None, 30), ("b", 0)), remove_if=col("value") == 0)
    changed_df = table.changed_rows(since=2, version=3)
    assert collect_sorted_rows(changed_df) == [(None, 30), ("a", 11)]
    assert {Path(file).parent.name for file in changed_df.inputFiles()} == {
        "0000000003-changed"
    }
    assert collect_sorted_rows(table.changed_keys(since=1, version=2)) == [
        ("a",),
        ("c",),
    ]


@pytest.mark.parametrize("tidy_as", ["compacted", "since"])
def test_changed_rows_matches_lookup_with_duplicate_keys_and_compaction(
    table, rows, tidy_as
):
    if tidy_as == "since":
        table.replace(rows(*((str(n), n) for n in range(9_000))))
    initial_version = table.version
    for updates in ([("a", 10)] * 2, [(None, 30), ("b", 20), ("b", 20)], [("c", 50)]):
        previous_version = table.version
        table.upsert(rows(*updates))
        for since in {initial_version, previous_version, table.version}:
            expected_df = table.read(matching=table.changed_keys(since))
            assert collect_sorted_rows(
                table.changed_rows(since, table.version)
            ) == collect_sorted_rows(expected_df)
    assert tidy_as in max(Path(table.path).iterdir()).name


def test_replaying_last_append_is_idempotent(spark, tmp_path, rows):
    log = AppendOnlyTable(spark, str(tmp_path / "log"), SCHEMA)
    for label in ("first", "second", "second"):
        log.append(rows(("a", 1)), label)
    assert collect_sorted_rows(log.read()) == [("a", 1)] * 2


def test_changed_keys_returns_none_for_expired_version(table, rows):
    for value in range(3):
        table.upsert(rows(("a", value)))
    Path(table.superseded()[0], "_SUCCESS").unlink()
    assert table.changed_keys(since=2) is None


def make_numbered_df(spark, path, row_count, value):
    df = spark.range(row_count).select(md5(col("id").cast("string")), lit(value))
    df.toDF(*SCHEMA.names).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_large_table_is_bucketed_and_read_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 32_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(session, str(tmp_path / "it's large"), SCHEMA, ["key"])
    table.create(make_numbered_df(session, tmp_path / "all", 20_000, 0))
    updates_df = make_numbered_df(session, tmp_path / "some", 500, 1)
    table.upsert(updates_df)

    # Simulate a new application with no catalog entry. Dropping an external table keeps its files.
    for entry in session.sql("SHOW TABLES LIKE 'jobtide_*'").collect():
        session.sql(f"DROP TABLE {entry.tableName}")
    for df, expected_counts in [
        (table.read(), {0: 19_500, 1: 500}),
        (table.read(1, updates_df), {0: 500}),
    ]:
        assert dict(df.groupBy("value").count().collect()) == expected_counts
        plan = get_physical_plan(df)
        assert "Bucketed: true" in plan and not re.search(
            r"(Exchange|Sort)\nInput .*value#", plan
        )

    table.upsert(make_numbered_df(session, tmp_path / "half", 10_000, 2))
    assert len(table.superseded()) == 3
    assert dict(table.read().groupBy("value").count().collect()) == {
        0: 10_000,
        2: 10_000,
    }


def test_small_deltas_are_merged_without_rewriting_base(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    table.create(make_numbered_df(spark, tmp_path / "all", 20_000, 0))
    deleted_key = table.read().first().key
    table.upsert(rows((deleted_key, 0)), remove_if=lit(True))
    for value in range(1, 40):
        table.upsert(
            rows((f"new{value % 10}", value)).coalesce(1), label=f"step{value}"
        )

    assert not list(Path(table.path).glob("*compacted*")) and table.label == "step39"
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 10
    assert collect_sorted_rows(table.read().filter("value > 0"), "value") == [
        (n,) for n in range(30, 40)
    ]
    assert table.read().count() == 20_009 and table.changed_keys(since=1).count() == 11

    matched_df = table.read(matching=rows((deleted_key, 0), ("new3", 0)))
    pushed_filters = re.findall("PushedFilters: .*", get_physical_plan(matched_df))
    assert pushed_filters and all("In(key" in line for line in pushed_filters)
    assert collect_sorted_rows(matched_df) == [("new3", 33)]


@pytest.mark.parametrize(("count", "length"), [(5_000, 50), (20, 10_000)])
def test_lookup_plan_size_is_bounded_for_many_or_long_keys(
    spark, tmp_path, count, length
):
    base_df = spark.range(2 * count).selectExpr(
        f"lpad(id, {length}, 'k') key", "int(id) value"
    )
    table = KeyedTable(spark, str(tmp_path / "table"), base_df.schema, ["key"])
    table.create(base_df)
    table.upsert(base_df.filter("value % 10 = 0"))

    matched_df = table.read(matching=base_df.filter("value % 2 = 0"))
    assert len(get_physical_plan(matched_df)) < 50_000
    assert sorted(row.value for row in matched_df.collect()) == list(
        range(0, 2 * count, 2)
    )


def test_append_only_compaction_preserves_all_rows(spark, tmp_path, rows):
    log = AppendOnlyTable(spark, str(tmp_path / "log"), SCHEMA)
    log.fold_after = 3
    for batch_id in (1, 2, 3, 3, 4, 5, 6):
        log.append(rows(("a", batch_id)), f"increment{batch_id}")
    assert collect_sorted_rows(log.read(), "value") == [(n,) for n in range(1, 7)]
    assert len({Path(file).parent for file in log.read().inputFiles()}) < log.fold_after
