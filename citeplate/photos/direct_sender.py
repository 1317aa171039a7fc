"""Publish a folder's files to a landing table without validating their names or content.

Files are published in batches. Each batch is first recorded in a ledger inside the landing table, which
assigns each file a ``seq`` from the batch ID and the file's position in filename order. Only then are the
files read and appended, so an interrupted batch can be resumed with the same sequence numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeplate.operators.ordering import with_row_number
from citeplate.photos.uploads import FIRST_DIRECT_SEQ, to_messages
from citeplate.sources.folders import list_files, with_content
from citeplate.sources.sinks import append_once
from citeplate.sources.stored import StoredTable

MAX_FILES_PER_DELIVERY = 2**32


class DirectSender:
    """Publishes files to a single landing table from any number of folders, one folder at a time."""

    def __init__(self, spark: SparkSession, landing_path: str):
        self._spark, self._landing = spark, landing_path
        self._ledger = StoredTable(
            spark,
            f"{landing_path}/_sender/ledger",
            "seq bigint, filename string, path string",
        )
        self.skipped = StoredTable(
            spark,
            f"{landing_path}/_sender/skipped",
            "path string, filename string",
            history=1,
        )

    def publish_all(self, folder: str) -> None:
        """Publish all files, including previously published ones."""
        self._deliver(list_files(self._spark, folder))

    def publish_new(self, folder: str, incomplete_pattern: str | None = None) -> None:
        """Publish files with new paths. Filenames matching ``incomplete_pattern`` are listed in ``skipped`` instead."""
        files = list_files(self._spark, folder)
        if incomplete_pattern:
            self.skipped.replace(
                files.filter(col("filename").rlike(incomplete_pattern))
            )
            files = files.filter(~col("filename").rlike(incomplete_pattern))
        self._deliver(files.join(self._ledger.read(), "path", "left_anti"))

    def _deliver(self, files: DataFrame) -> None:
        last_batch_id = self._ledger.manifest().version
        if last_batch_id:
            self._append(last_batch_id)
        first_seq = FIRST_DIRECT_SEQ + last_batch_id * MAX_FILES_PER_DELIVERY
        numbered_df = with_row_number(files, [], ["filename"], "place")
        self._ledger.merge(
            numbered_df.select(
                (col("place") + first_seq).alias("seq"), "filename", "path"
            )
        )
        if self._ledger.manifest().version > last_batch_id:
            self._append(last_batch_id + 1)

    def _append(self, batch_id: int) -> None:
        files = self._ledger.updates_between(batch_id - 1, batch_id)
        append_once(
            to_messages(with_content(files)), self._landing, f"folder-{batch_id}"
        )
