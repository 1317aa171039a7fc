"""Tests for the corpus CLI commands."""

import os

from citeplate import cli
from citeplate.llm import plans, tokens
from citeplate.llm.jobs import JOBS
from tests.builders import write_parquet
from tests.support import rows


def test_commands_can_be_chained_and_fail_if_output_exists(spark, tmp_path):
    def run(command, *args):
        return cli.main(
            [command, *(arg.format(tmp_path) for arg in args)], cli.build_parser(JOBS)
        )

    write_parquet(
        tmp_path / "raw", [(1, "mit license"), (2, None)], "doc_id bigint, text string"
    )
    tokenizer_path = os.path.join(
        os.environ[tokens.FOLDER_VARIABLE], plans.TOKENIZER_FILE
    )

    assert run("scan-licenses", "{}/raw", "{}/scanned") == 0
    assert run("scan-licenses", "{}/raw", "{}/scanned") == 1
    assert (
        run("pack", "{}/scanned", tokenizer_path, "{}/packed", "--capacity", "16") == 0
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/scanned").select("doc_id", "labels")
    ) == [(1, "mit"), (2, "")]
    assert rows(
        spark.read.parquet(f"{tmp_path}/packed").select("n_tokens", "boundaries")
    ) == [(4, [0, 3])]
