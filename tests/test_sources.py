"""Tests for file readers, sinks and the shared scratch directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from citeplate import workspace
from citeplate.session import session_settings
from citeplate.sources import sinks, text
from citeplate.sources.folders import read_files
from tests.builders import make_df, write_text_files
from tests.support import assert_same_rows, rows, read_output_lines


def test_lines_are_numbered_in_order_across_files_and_splits(
    spark, either_size, tmp_path
):
    files = {
        "a b+é%41.txt": [f"short {n}" for n in range(20)],
        "b.txt": ["", *(f"long {n}" for n in range(400)), ""],
    }
    write_text_files(tmp_path, {**files, "c.txt": []})
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress(b"x\r\nno break"))
    files["d.txt.gz"] = ["x", "no break"]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = rows(text.read_numbered_lines(spark, str(tmp_path)))
    expected_lines = [(name, line) for name, lines in files.items() for line in lines]
    assert actual == [
        (number, *line) for number, line in enumerate(expected_lines, start=1)
    ]


@pytest.mark.parametrize(
    ("keep_quotes", "expected"),
    [
        (
            False,
            [
                (None, "NAME"),
                (1, "CA"),
                (2, None),
                (3, '"a'),
                (4, None),
                (None, " x"),
                (None, None),
            ],
        ),
        (
            True,
            [
                (None, '"NAME"'),
                (1, '"CA"'),
                (None, '""'),
                (3, '"a'),
                (4, None),
                (None, " x"),
                (None, None),
            ],
        ),
    ],
)
def test_read_delimited_keeps_malformed_lines(spark, tmp_path, keep_quotes, expected):
    folder = write_text_files(
        tmp_path,
        {"f": ['"ID","NAME"', '1,"CA"', '"2",""', '3,"a,b"', "4", " 5, x", ""]},
    )
    assert_same_rows(
        rows(
            text.read_delimited(
                spark, folder, {"id": "int", "name": "string"}, keep_quotes
            )
        ),
        expected,
    )


def test_csv_round_trips_except_for_empty_strings(spark, tmp_path):
    values = [
        "plain",
        " padded\t",
        "a,b",
        '"CA"',
        '""',
        "back\\slash",
        "two\nlines",
        "cr\rlf\r\n",
        "#",
        "é",
        None,
    ]
    data = [(row_id, value, 0.1) for row_id, value in enumerate(values)]
    df = make_df(spark, data, "id bigint, text string, ratio float")
    sinks.write_csv(df.union(spark.sql("SELECT -1, '', NULL")), str(tmp_path / "out"))

    assert rows(text.read_csv(spark, str(tmp_path / "out"), df.schema)) == [
        (-1, None, None),
        *rows(df),
    ]
    assert {"-1,,", "0,plain,0.1"} <= set(read_output_lines(tmp_path / "out"))


def test_key_value_output_is_sorted_bytewise_across_part_files(spark, tmp_path):
    keys = ["", " a", '"q"', "B", "a", "é", "ｚ", "🚲"]
    pairs = make_df(spark, [(key, 1) for key in reversed(keys)], "k string, v int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sinks.write_key_value(pairs, str(tmp_path / "out"))

    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [f"{key}\t1" for key in keys]


@pytest.mark.parametrize(
    "write",
    [sinks.write_table, sinks.write_delimited, sinks.write_key_value, sinks.write_csv],
)
def test_sinks_do_not_overwrite_existing_path(spark, tmp_path, write):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        write(make_df(spark, [("a", 1)], "k string, v int"), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_all_rows_are_printed(spark, capsys):
    sinks.print_rows(spark.range(30).selectExpr("id", "NULL AS missing"))
    assert capsys.readouterr().out.split() == [f"({n},)" for n in range(30)]


def test_concurrent_write_failure_is_raised_after_other_writes_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        sinks.write_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]


@pytest.mark.parametrize(
    "files",
    [
        {
            "a b+%41.jpg": b"one",
            "empty é": b"",
            "_DSC 0001.JPG": b"two",
            ".hidden.gz": b"three",
            "_none": b"",
        },
        {"only": b""},
        {},
    ],
)
def test_read_files_includes_hidden_and_empty_files(spark, tmp_path, files):
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert rows(read_files(spark, str(tmp_path))) == sorted(files.items())


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_uri] = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        [inner_path] = sinks.write_concurrently(
            spark, lambda: workspace.new_scratch_path(spark, "inner")
        )
        spark.range(3).write.parquet(inner_path)
        assert Path(inner_path).exists()

    assert not Path(inner_path).exists()
    assert outer_df.count() == 3
