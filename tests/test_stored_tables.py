"""Tests for versioned tables: merges, compaction and failed updates."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citeplate.operators.upsert import upsert
from citeplate.sources import filesystem
from citeplate.sources.stored import StoredTable, aggregate_with, upsert_by
from tests.builders import make_df
from tests.support import rows

KEY_VALUE_SCHEMA = "key int, value bigint"


def add_up(pairs):
    return pairs.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.fixture
def pairs(spark):
    return lambda *values: make_df(spark, values, KEY_VALUE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, upsert_by("key")
    )


def test_new_table_is_empty(table):
    assert rows(table.read()) == []
    assert table.read().columns == ["key", "value"]


def test_merge_upserts_rows_and_keeps_old_versions_readable(table, pairs):
    table.replace(pairs((1, 10), (2, 20)))
    first_snapshot = table.read()
    table.merge(pairs((2, 21), (3, 30)))
    table.merge(pairs((3, None)))

    assert rows(table.read()) == [(1, 10), (2, 21), (3, None)]
    assert rows(first_snapshot) == rows(table.read(version=1)) == [(1, 10), (2, 20)]
    assert rows(table.updates_between(1, 3)) == [(2, 21), (3, None)]


def test_empty_merge_creates_no_version_unless_it_records_progress(table, pairs):
    table.merge(pairs())
    assert table.manifest().version == 0
    table.merge(pairs(), {"source": 7})
    assert table.manifest().progress == {"source": 7}


def test_failed_merge_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs((1, 10)))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('stopped'), id) AS value"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(failing_df, {"source": 1})

    assert rows(table.read()) == [(1, 10)]
    assert table.manifest().progress == {}
    table.merge(pairs((2, 20)))
    assert rows(table.read()) == [(1, 10), (2, 20)]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.publish_text(spark, str(tmp_path / "1.json"), "first")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, str(tmp_path / "1.json"), "second")
    assert filesystem.read_text(spark, str(tmp_path / "1.json")) == "first"


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (upsert_by("key"), [(0, 9), (1, 7), (2, 8)]),
        (aggregate_with(add_up), [(0, 18), (1, 12), (2, 15)]),
    ],
)
def test_compaction_limits_parts_and_preserves_rows_and_history(
    spark, tmp_path, pairs, monkeypatch, rule, expected
):
    monkeypatch.setattr("citeplate.sources.stored.COMPACTION_FAN_IN", 3)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, rule)
    for n in range(10):
        table.merge(pairs((n % 3, n)))

    assert list(table.manifest().parts.values()) == [9, 1]
    assert rows(table.read()) == expected
    assert rows(table.updates_between(3, 5)) == [(0, 3), (1, 4)]


def test_compacted_parts_are_deleted_once_no_retained_version_references_them(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("citeplate.sources.stored.COMPACTION_FAN_IN", 2)
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, history=1)
    for n in range(3):
        table.merge(pairs((n, n)))
    assert len(table.superseded()) == 2
    assert rows(table.read(version=2)) == [(0, 0), (1, 1)]

    table.merge(pairs((3, 3)))
    assert table.superseded() == []
    assert table.read().count() == 4


def test_parts_from_previous_run_are_reported_but_not_deleted(
    table, pairs, monkeypatch
):
    table.replace(pairs((1, 10)))
    previous_folders = table.folders()
    monkeypatch.setattr("citeplate.sources.stored._own_parts", {})
    table.replace(pairs((2, 20)))
    table.replace(pairs((3, 30)))

    assert table.forget_history() == previous_folders == table.superseded()
    assert rows(table.read(version=1)) == [(1, 10)]


def test_follow_applies_each_source_update_exactly_once(spark, tmp_path, pairs):
    source = StoredTable(spark, str(tmp_path / "source"), KEY_VALUE_SCHEMA)
    sums = StoredTable(
        spark, str(tmp_path / "sums"), KEY_VALUE_SCHEMA, aggregate_with(add_up)
    )
    source.merge(pairs((1, 1)))
    source.merge(pairs((1, 2)))
    sums.follow(source, add_up)
    sums.follow(source, add_up)
    source.merge(pairs((1, 4)))
    sums.follow(source, add_up)

    assert rows(sums.read()) == [(1, 7)]
    assert sums.manifest().version == 2


def test_upsert_reports_action_per_row_and_writes_only_changes(table, pairs):
    table.replace(pairs((1, 10), (2, None), (3, 30)))
    result = upsert(table, pairs((2, None), (3, None), (4, 40)), ["key"])

    assert rows(result) == [
        (1, 10, "kept"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (4, 40, "inserted"),
    ]
    assert rows(table.updates_between(1, 2)) == [(3, None), (4, 40)]
