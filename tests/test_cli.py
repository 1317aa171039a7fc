"""Tests for the command-line interface."""

import pytest

from citeplate import cli, schemas
from citeplate.photos.recognizers import (
    DEFAULT_RECOGNIZER,
    CommandRecognizer,
    embedded_report,
)
from citeplate.plans import catalog
from tests.builders import START_TIME, jpeg, report, write_parquet, write_text_files
from tests.support import rows, read_output_lines


def parse(*arguments):
    return cli.build_parser().parse_args(arguments)


def test_options_are_parsed_as_job_parameter_types():
    options = parse(
        "sample-patents", "in", "out", "--fraction", "0.5", "--seed", "7", "--from-text"
    )
    assert (options.fraction, options.seed, options.from_text) == (0.5, 7, True)
    assert parse("check-field-counts", "a", "b", "out").inputs == ["a", "b"]


@pytest.mark.parametrize(
    ("arguments", "recognizer"),
    [
        ([], DEFAULT_RECOGNIZER),
        (
            ["--recognizer", "citeplate.photos.recognizers:embedded_report"],
            embedded_report,
        ),
        (["--recognizer-command", "read 'a b'"], CommandRecognizer(("read", "a b"))),
    ],
)
def test_recognizer_options_accept_callable_or_external_command(arguments, recognizer):
    assert parse("index-photos", "in", "out", *arguments).recognizer == recognizer


def test_recognizer_timeout_is_configurable():
    _, options = cli.parse_command(
        ["index-photos", "in", "out", "--recognizer-timeout", "600"], cli.build_parser()
    )
    assert options["recognizer"] == CommandRecognizer(
        DEFAULT_RECOGNIZER.command, timeout_seconds=600
    )


def test_job_rerun_fails_when_output_exists(spark, tmp_path, capsys):
    inputs = [
        write_text_files(tmp_path / name, {"f": ["a,1"]})
        for name in ("records", "side")
    ]
    command = ["lookup-adjusted-sum", *inputs, str(tmp_path / "out")]

    assert cli.main(command) == 0
    assert read_output_lines(tmp_path / "out/totals") == ["a\t2"]
    assert cli.main(command) == 1
    assert "already exists" in capsys.readouterr().err


def test_missing_input_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        cli.main(
            [
                "same-state-fraction",
                *(str(tmp_path / name) for name in ("citations", "patents", "out")),
            ]
        )
        == 1
    )


def test_upload_is_queryable_after_streams_catch_up(spark, tmp_path):
    def run_cli(command, *arguments):
        return cli.main(
            [command, *(argument.format(tmp_path) for argument in arguments)]
        )

    upload = (1, START_TIME, "my car.jpg", jpeg(comment=report([("P1", 90)])))
    write_parquet(tmp_path / "uploads/first", [upload], schemas.UPLOADS_SCHEMA)
    write_parquet(
        tmp_path / "requests/first",
        [(1, START_TIME, "names_by_plate", "P1")],
        schemas.INDEX_REQUESTS_SCHEMA,
    )
    recognizer_option = "--recognizer=citeplate.photos.recognizers:embedded_report"

    assert (
        run_cli(
            "stream-upload-publish",
            "{}/uploads",
            "{}/landing",
            "{}/front",
            "{}/front-restart",
        )
        == 0
    )
    assert (
        run_cli(
            "stream-photo-worker",
            "{}/landing",
            "{}/worker",
            "{}/worker-restart",
            recognizer_option,
        )
        == 0
    )
    assert (
        run_cli("answer-live-lookups", "{}/mistyped", "{}/requests", "{}/answers") == 1
    )
    assert run_cli("answer-live-lookups", "{}/worker", "{}/requests", "{}/answers") == 0
    assert read_output_lines(tmp_path / "answers/responses") == [
        '{"license":"P1","filenames":["my_car.jpg"]}'
    ]

    assert (
        run_cli("export-stream-table", "{}/worker", "no_such_table", "{}/export") == 1
    )
    assert run_cli("export-stream-table", "{}/worker", "worker_log", "{}/export") == 0
    assert rows(
        spark.read.parquet(f"{tmp_path}/export/worker_log").select("seq", "status")
    ) == [(1, "ok")]


def test_runs_plan_by_name(spark, odd_data, tmp_path):
    assert cli.main(["run-plan", "no_such_plan", odd_data, str(tmp_path / "out")]) == 1
    assert (
        cli.main(["run-plan", "locality_by_lag", odd_data, str(tmp_path / "out")]) == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")))


def test_help_lists_every_plan_with_its_description(capsys):
    with pytest.raises(SystemExit, match="0"):
        parse("run-plan", "--help")
    help_text = capsys.readouterr().out
    assert all(
        f"  {name}\n      {plan.__doc__[:30]}" in help_text
        for name, plan in catalog().items()
    )
