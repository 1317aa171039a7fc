"""Cleanup of directories that stored tables no longer reference."""

import logging

from pyspark.sql import SparkSession

from citeplate.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def list_superseded(spark: SparkSession, table: str) -> list[str]:
    """Print the directories of a stored table that its latest version doesn't reference, one per line.

    They can be deleted while no job is using the table. Refresh a citation store's counts first.
    """
    superseded_dirs = StoredTable(spark, table, schema="").superseded()
    for directory in superseded_dirs:
        print(directory)
    return superseded_dirs


def drop_history(table: StoredTable) -> None:
    """Delete superseded directories written by this run. Any others are left in place and logged in a warning."""
    if remaining_dirs := table.forget_history():
        logger.warning(
            "earlier runs left old rows in these folders, which can be deleted: %s",
            " ".join(remaining_dirs),
        )
