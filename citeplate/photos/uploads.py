"""Convert uploaded files into messages for the scanning workers."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, struct, to_json, when

from citeplate.functions.filenames import clean_filename, has_allowed_extension
from citeplate.functions.images import content_digest, image_format, named_format
from citeplate.session import session_settings

# Uploads keep their original seq and folder files are numbered from this offset, so both can share a landing table.
FIRST_DIRECT_SEQ = 2**62

# Spark's default Parquet batch size of 4,096 rows would take gigabytes per task with real photos.
PHOTOS_PER_READ = 64


def reads_photos[Job: Callable](job: Job) -> Job:
    """Decorate a job to use a small Parquet reader batch size. Its first argument must be the SparkSession."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with session_settings(
            spark, {"spark.sql.parquet.columnarReaderBatchSize": PHOTOS_PER_READ}
        ):
            return job(spark, *args, **kwargs)

    return wrapper


def to_messages(files: DataFrame) -> DataFrame:
    """Convert ``seq, filename, content`` rows to ``schemas.MESSAGES_SCHEMA`` without validating filenames."""
    return files.select(
        "seq", "filename", content_digest("content").alias("digest"), "content"
    )


def build_upload_messages(uploads: DataFrame) -> DataFrame:
    """Build messages for uploads with an allowed extension. Filenames are validated before being sanitized."""
    return to_messages(get_accepted_uploads(uploads))


def get_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Filter to uploads with an allowed extension and sanitize their filenames."""
    return uploads.filter(has_allowed_extension("filename")).withColumn(
        "filename", clean_filename("filename")
    )


def with_sender(messages: DataFrame) -> DataFrame:
    """Add ``sender`` (``web`` or ``folder``) and ``source_key``, the sender's identifier for the message."""
    is_direct = col("seq") >= FIRST_DIRECT_SEQ
    source_key = when(is_direct, col("filename")).otherwise(col("seq").cast("string"))
    return messages.withColumns(
        {"sender": when(is_direct, "folder").otherwise("web"), "source_key": source_key}
    )


def get_rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return rejected uploads with a ``reason``. Content is dropped but can be looked up in the source by ``seq``."""
    reason = when(col("filename").isNull(), "no name").otherwise("ending not allowed")
    return (
        uploads.filter(~has_allowed_extension("filename"))
        .drop("content")
        .withColumn("reason", reason)
    )


def build_receipts(messages: DataFrame) -> DataFrame:
    """Build the sender's JSON receipt for each message, containing its digest."""
    return messages.select(to_json(struct("digest")).alias("receipt"))


def classify_formats(uploads: DataFrame) -> DataFrame:
    """Compare each file's detected format with its extension, as ``seq, image_format, named_format, mismatch``."""
    formats = uploads.select(
        "seq",
        image_format("content").alias("image_format"),
        named_format("filename").alias("named_format"),
    )
    return formats.withColumn("mismatch", ~equal_null("image_format", "named_format"))
