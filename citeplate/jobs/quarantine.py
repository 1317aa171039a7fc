"""Quarantine and strict-mode handling for invalid input records."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from citeplate.sources.sinks import write_concurrently

logger = logging.getLogger(__name__)


class InvalidInputError(ValueError):
    """Raised when a job encounters an invalid input line in strict mode."""


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise on the first rejected ``file_name, line, reason`` row. Used in strict mode before writing output."""
    for file_name, line, reason in rejected_df.take(1):
        raise InvalidInputError(f"{reason} in {file_name}: {line!r}")


def write_rejected(rejected_df: DataFrame, output: str) -> None:
    """Write rejected rows to the ``rejected`` table in the job's output directory."""
    observation = Observation()
    rejected_df.observe(observation, count("*").alias("n_rows")).write.parquet(
        f"{output}/rejected"
    )
    if n_rows := observation.get["n_rows"]:
        logger.warning("%d rows were set aside in %s/rejected", n_rows, output)


def run_with_quarantine[Result](
    action: Callable[[], Result], rejected_df: DataFrame, output: str
) -> Result:
    """Run ``action`` and write the rejected rows concurrently. Returns the result of ``action``."""
    result, _ = write_concurrently(
        rejected_df.sparkSession, action, lambda: write_rejected(rejected_df, output)
    )
    return result
