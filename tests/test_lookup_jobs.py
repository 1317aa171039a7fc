"""End-to-end tests for the lookup jobs, using text files on disk as input."""

import pytest
from pyspark.errors import AnalysisException

from citeplate.jobs import lookups
from citeplate.jobs.quarantine import InvalidInputError
from tests.builders import write_text_files
from tests.support import rows, read_output_lines


@pytest.fixture
def run(spark, tmp_path):
    def run_adjusted_sum(record_files, lookup_lines, **options):
        records_path = write_text_files(tmp_path / "records", record_files)
        lookup_path = (
            write_text_files(tmp_path / "side", {"amounts": lookup_lines}) + "/amounts"
        )
        return lookups.lookup_adjusted_sum(
            spark, records_path, lookup_path, str(tmp_path / "out"), **options
        )

    return run_adjusted_sum


def test_lookup_amount_is_added_once_per_record(run, tmp_path):
    files = {
        "one": ["hello,1", "world,1", "!,3"],
        "two": ["hello,1", "hadoop,1", "world,1", "!,2"],
    }
    totals_df = run(files, ["hello,1", "world,1", "hadoop,1"])

    assert rows(totals_df) == [("!", 5), ("hadoop", 2), ("hello", 4), ("world", 4)]
    assert read_output_lines(tmp_path / "out/totals") == [
        "!\t5",
        "hadoop\t2",
        "hello\t4",
        "world\t4",
    ]


def test_uses_last_valid_lookup_entry_and_trims_only_lookup_fields(run):
    totals_df = run(
        {"f": ["a,1", " a,1", ",1"]},
        ["a,10", "\ta , 20 ,revised", "a,none", ",5", "unused,7"],
    )
    assert rows(totals_df) == [("", 6), (" a", 1), ("a", 21)]


def test_totals_can_exceed_int32_range(run):
    assert rows(run({"f": ["a,2147483647"] * 2}, ["a,2147483647"])) == [
        ("a", 4 * (2**31 - 1))
    ]


def test_malformed_lines_are_quarantined(spark, run, tmp_path):
    assert rows(run({"f": ["a,1", "a,x", "b", "b", "b,1,2"]}, ["a"])) == [("a", 1)]
    assert rows(spark.read.parquet(str(tmp_path / "out/rejected"))) == [
        ("amounts", "a", "bad amount"),
        ("f", "a,x", "bad value"),
        ("f", "b", "bad value"),
        ("f", "b", "bad value"),
        ("f", "b,1,2", "bad value"),
    ]


@pytest.mark.parametrize(
    ("record", "listing", "message"),
    [("a,x", "a,1", "bad value in f"), ("a,1", "a", "bad amount in amounts")],
)
def test_strict_mode_fails_before_writing(run, tmp_path, record, listing, message):
    with pytest.raises(InvalidInputError, match=message):
        run({"f": [record]}, [listing], strict=True)
    assert not (tmp_path / "out").exists()


def test_fails_when_lookup_file_is_missing(spark, tmp_path):
    records_path = write_text_files(tmp_path / "records", {"f": ["a,1"]})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        lookups.lookup_adjusted_sum(
            spark, records_path, str(tmp_path / "missing"), str(tmp_path / "out")
        )


def test_fails_when_output_exists(run, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        run({"f": ["a,1"]}, [])


def test_field_count_check_parses_valid_lines_and_preserves_raw_rejected_lines(
    spark, tmp_path
):
    input_path = write_text_files(
        tmp_path / "pairs", {"f": ["a,1", "a,,", ",b,", ",,", "a,b,c"]}
    )
    report_df = lookups.check_field_counts(spark, [input_path], str(tmp_path / "out"))

    assert [row[2:] for row in rows(report_df)] == [
        (0, 1, 4, False),
        (1, 1, 2, False),
        (2, 2, 1, True),
        (3, 1, 5, False),
    ]
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/lines/accepted={flag}")
        for flag in ("true", "false")
    )
    assert rows(accepted_df.select("source", "field_0", "field_1")) == [
        ("pairs", "", "b"),
        ("pairs", "a", "1"),
    ]
    assert rows(rejected_df.select("line_no", "line")) == [
        (2, "a,,"),
        (4, ",,"),
        (5, "a,b,c"),
    ]
