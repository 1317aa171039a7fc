"""Photo processing jobs. ``uploads`` is a Parquet table matching ``schemas.UPLOADS_SCHEMA``, or a landing table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from citeplate import schemas
from citeplate.functions.images import content_digest
from citeplate.functions.reports import DEFAULT_THRESHOLD
from citeplate.jobs import quarantine
from citeplate.operators.joins import lookup_join
from citeplate.photos import exif, recognition
from citeplate.photos.direct_sender import DirectSender
from citeplate.photos.recognizers import DEFAULT_RECOGNIZER, Recognizer
from citeplate.photos.uploads import (
    get_accepted_uploads,
    build_upload_messages,
    reads_photos,
    get_rejected_uploads,
)
from citeplate.plates import indexes
from citeplate.plates.sightings import explode_plates
from citeplate.sources.filesystem import fail_if_exists
from citeplate.sources.sinks import write_table
from citeplate.sources.tables import read_table
from citeplate.streaming import results
from citeplate.workspace import materialize

logger = logging.getLogger(__name__)


def publish_photo_folder(spark: SparkSession, folder: str, landing: str) -> DataFrame:
    """Append each file in a directory to a landing table as a message, without validating names or content.

    Returns the landing table. The upload stream may write to the same table.
    """
    DirectSender(spark, landing).publish_all(folder)
    return read_table(spark, landing, schemas.MESSAGES_SCHEMA)


@reads_photos
def index_photos(
    spark: SparkSession,
    uploads: str,
    output: str,
    recognizer: Recognizer = DEFAULT_RECOGNIZER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Validate uploads, run plate recognition and build the four indexes.

    Writes the indexes to ``indexes``, rejected uploads to ``rejected``, and each accepted upload's
    report or error to ``recognitions``.
    """
    fail_if_exists(spark, output)
    uploads_df = read_table(spark, uploads, schemas.UPLOADS_SCHEMA)
    recognitions_df = recognition.with_plates(
        build_upload_messages(uploads_df), recognizer, threshold
    ).drop("content")
    recognitions_df = quarantine.run_with_quarantine(
        lambda: _write_outcomes(recognitions_df, f"{output}/recognitions"),
        get_rejected_uploads(uploads_df),
        output,
    )
    return indexes.write_lists(
        indexes.build_lists(explode_plates(recognitions_df)), f"{output}/indexes"
    )


@reads_photos
def recognize_plates(
    spark: SparkSession,
    uploads: str,
    output: str,
    recognizer: Recognizer = DEFAULT_RECOGNIZER,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write each file's recognition status, likely plates and error message to ``recognitions``."""
    fail_if_exists(spark, output)
    recognitions_df = recognition.with_plates(
        read_table(spark, uploads, schemas.UPLOADS_SCHEMA), recognizer, threshold
    )
    return _write_outcomes(
        recognitions_df.select("seq", "status", "plates", "error"),
        f"{output}/recognitions",
    )


@reads_photos
def archive_reports(
    spark: SparkSession,
    uploads: str,
    output: str,
    recognizer: Recognizer = DEFAULT_RECOGNIZER,
) -> DataFrame:
    """Run a recognizer on every image and write its raw output or error to ``reports``.

    Scan jobs can read this table, so thresholds can be tuned without rerunning recognition.
    """
    fail_if_exists(spark, output)
    reports_df = recognition.with_reports(
        read_table(spark, uploads, schemas.UPLOADS_SCHEMA), recognizer
    )
    images_df = reports_df.filter(col("image_format").isNotNull()).withColumn(
        "digest", content_digest("content")
    )
    return _write_outcomes(images_df.drop("content"), f"{output}/reports")


@reads_photos
def write_scan_log(
    spark: SparkSession,
    uploads: str,
    output: str,
    recognizer: Recognizer = DEFAULT_RECOGNIZER,
) -> DataFrame:
    """Write each accepted upload's report, camera timestamp and GPS tags to ``scans`` for downstream scan jobs.

    Recognition errors are recorded in ``error`` and EXIF corruption in ``damage``; in both cases the photo's
    other fields are preserved. Rejected uploads are written to ``rejected``.
    """
    fail_if_exists(spark, output)
    uploads_df = read_table(spark, uploads, schemas.UPLOADS_SCHEMA)
    reports_df = recognition.with_reports(
        get_accepted_uploads(uploads_df), recognizer, with_camera=True
    )
    digest = content_digest("content").alias("digest")
    scans_df = reports_df.select(
        "seq", "uploaded_at", "filename", digest, "report", "camera.*", "error"
    )
    quarantine.run_with_quarantine(
        lambda: _write_outcomes(scans_df, f"{output}/scans"),
        get_rejected_uploads(uploads_df),
        output,
    )
    return read_table(spark, f"{output}/scans", schemas.SCANS_SCHEMA)


@reads_photos
def retry_failed_photos(
    spark: SparkSession,
    landing: str,
    store: str,
    recognizer: Recognizer = DEFAULT_RECOGNIZER,
    threshold: float = DEFAULT_THRESHOLD,
    more_formats: bool = False,
    log: str | None = None,
) -> DataFrame:
    """Reprocess the messages that a worker logged as failed, and update its log and sightings.

    ``log`` matches the worker option of the same name. Stop the worker first. Messages that fail again keep
    their latest error, and the job is safe to interrupt or rerun. Returns the new log rows.
    """
    log_table = results.worker_log(spark, log or store)
    if (
        not (start_version := log_table.manifest().version)
        and not read_table(spark, landing, schemas.MESSAGES_SCHEMA).isEmpty()
    ):
        raise FileNotFoundError(f"no worker has written {log_table.path}")
    failed_df = materialize(log_table.read().filter("status = 'failed'").select("seq"))
    messages_df = lookup_join(
        read_table(spark, landing, schemas.MESSAGES_SCHEMA),
        failed_df,
        "seq",
        "left_semi",
    )
    log_table.merge(
        recognition.build_log_entries(messages_df, recognizer, threshold, more_formats)
    )
    results.merge_new_sightings(spark, store, log_table)
    return log_table.updates_between(start_version, log_table.manifest().version)


@reads_photos
def geotag_photos(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Write each file's GPS position, or the reason it is missing, to ``positions``."""
    fail_if_exists(spark, output)
    return write_table(
        exif.geotags(read_table(spark, uploads, schemas.UPLOADS_SCHEMA)),
        f"{output}/positions",
    )


@reads_photos
def extract_exif(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Write each file's EXIF tags to ``exif``, and list files with a corrupt segment in ``rejected``.

    Returns one row per file and tag.
    """
    fail_if_exists(spark, output)
    exif_df = exif.with_exif(read_table(spark, uploads, schemas.UPLOADS_SCHEMA)).select(
        "seq", "filename", "exif"
    )
    exif_df = write_table(exif_df, f"{output}/exif")
    quarantine.write_rejected(exif.get_corrupt_files(exif_df), output)
    return exif.explode_tags(exif_df)


def _write_outcomes(results_df: DataFrame, path: str) -> DataFrame:
    """Write recognition results. Recognition errors don't fail the job, so their count is logged as a warning."""
    observation = Observation()
    error_metrics = count("error").alias("n_failed"), F.min("error").alias("example")
    stored_df = write_table(results_df.observe(observation, *error_metrics), path)
    if observation.get["n_failed"]:
        logger.warning(
            "recognition failed for %(n_failed)d images, for example with: %(example)s",
            observation.get,
        )
    return stored_df
