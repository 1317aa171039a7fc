"""Tests for materializing intermediate tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from citeplate.workspace import materialize


def test_large_partition_of_wide_rows_is_written_in_small_row_groups(spark):
    # The key is a dummy value; encryption is only used to generate incompressible bytes.
    wide_df = spark.range(5_000, numPartitions=1).selectExpr(
        "aes_encrypt(repeat('x', 8192), repeat('0', 16)) AS noise"
    )
    (path,) = materialize(wide_df).inputFiles()
    metadata = pq.read_metadata(urlparse(path).path)

    assert metadata.num_rows == 5_000
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 12 * 1024 * 1024
    )
