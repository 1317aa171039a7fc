"""Run license plate recognition on a DataFrame of photos."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ifnull, lit, when

from citeplate.functions.images import JPEG_SIGNATURE, apply_content_udf, image_format
from citeplate.functions.reports import (
    DEFAULT_THRESHOLD,
    first_vehicle_candidates,
    filter_by_confidence,
    parse_report_results,
)
from citeplate.photos.exif import CAMERA_SCHEMA, read_camera, with_geotag
from citeplate.photos.recognizers import SETUP_ERRORS, Recognizer


def with_reports(
    photos: DataFrame,
    recognizer: Recognizer,
    with_camera: bool = False,
    more_formats: bool = False,
) -> DataFrame:
    """Add ``image_format``, the recognizer's raw ``report``, and an ``error`` message if it raised an exception.

    Non-image files are never passed to the recognizer; all three columns are null for them. If ``with_camera``
    is set, a JPEG's ``camera`` fields (``exif.CAMERA_SCHEMA``) are extracted in the same pass over its content.
    """

    def scan_photo(content: bytes) -> tuple:
        camera = (
            read_camera(content)
            if with_camera and content.startswith(JPEG_SIGNATURE)
            else None
        )
        try:
            return pa.scalar(recognizer(content), pa.string()).as_py(), None, camera
        except SETUP_ERRORS:
            raise
        except Exception as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
                camera,
            )

    classified_df = photos.withColumn(
        "image_format", image_format("content", more_formats)
    )
    schema = f"struct<report: string, error: string, camera: {CAMERA_SCHEMA}>"
    scanned_df = classified_df.withColumn(
        "_outcome",
        apply_content_udf(scan_photo, schema, col("image_format").isNotNull()),
    )
    scanned_df = scanned_df.select(*classified_df.columns, "_outcome.*")
    return scanned_df if with_camera else scanned_df.drop("camera")


def build_log_entries(
    messages: DataFrame, recognizer: Recognizer, threshold: float, more_formats: bool
) -> DataFrame:
    """Build a worker log entry per message: the ``with_plates`` columns plus ``geotag``, without ``content``."""
    reports = with_reports(
        messages, recognizer, with_camera=True, more_formats=more_formats
    )
    return with_geotag(_with_recognition_status(reports, threshold)).drop("content")


def with_plates(
    photos: DataFrame, recognizer: Recognizer, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``with_reports`` columns, candidate ``plates`` filtered by confidence, and a ``status``.

    The status is ``not_image``, ``ok``, or ``failed`` with the reason in ``error``. ``plates`` is empty
    unless the status is ``ok``.
    """
    return _with_recognition_status(with_reports(photos, recognizer), threshold)


def _with_recognition_status(reports: DataFrame, threshold: float) -> DataFrame:
    is_image = col("image_format").isNotNull()
    has_valid_report = col("_results").isNotNull()
    result_cols = {
        "status": when(has_valid_report, "ok")
        .when(is_image, "failed")
        .otherwise("not_image"),
        "error": when(
            is_image & ~has_valid_report,
            ifnull("error", lit("the report is not a JSON object")),
        ),
        "plates": filter_by_confidence(first_vehicle_candidates("_results"), threshold),
    }
    return (
        reports.withColumn("_results", parse_report_results("report"))
        .withColumns(result_cols)
        .drop("_results")
    )
