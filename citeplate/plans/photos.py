"""Plans over the binary content of uploaded files, using a recogniser that reads the photos' embedded reports."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.jobs import photos as jobs
from citeplate.photos.recognizers import embedded_report
from citeplate.photos.uploads import classify_formats
from citeplate.sources.tables import load, table_path
from citeplate.workspace import new_scratch_path


def photo_plate_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the four plate indexes from the uploads' binary content."""
    posting_lists_df = jobs.index_photos(
        spark,
        table_path(sf_dir, "uploads"),
        new_scratch_path(spark, "photos"),
        embedded_report,
    )
    return posting_lists_df.drop("first_seq")


def recognize_plates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each upload's high-confidence plates, or the reason it has none."""
    output_path = new_scratch_path(spark, "recognitions")
    return jobs.recognize_plates(
        spark, table_path(sf_dir, "uploads"), output_path, embedded_report
    ).drop("error")


def photo_scan_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a scan log of the accepted uploads, with each one's report, capture time and GPS tags."""
    return jobs.write_scan_log(
        spark,
        table_path(sf_dir, "uploads"),
        new_scratch_path(spark, "log"),
        embedded_report,
    )


def photo_geotags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each upload's GPS position, distinguishing missing positions from unreadable files."""
    return jobs.geotag_photos(
        spark, table_path(sf_dir, "uploads"), new_scratch_path(spark, "geotags")
    )


def extract_exif(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per upload and EXIF tag."""
    return jobs.extract_exif(
        spark, table_path(sf_dir, "uploads"), new_scratch_path(spark, "exif")
    )


def classify_image_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each upload's image format from its magic bytes and flag file extension mismatches."""
    return classify_formats(load(spark, sf_dir, "uploads"))


CLASSIFY_IMAGE_FORMAT_SQL = r"""
SELECT seq,
    CASE WHEN hex(content) LIKE 'FFD8FF%' THEN 'JPEG' WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'PNG'
        WHEN left(hex(content), 12) IN (hex('GIF87a'), hex('GIF89a')) THEN 'GIF' END AS image_format,
    CASE lower(regexp_extract(filename, '\.([A-Za-z]+)$', 1))
        WHEN 'jpg' THEN 'JPEG' WHEN 'jpeg' THEN 'JPEG' WHEN 'png' THEN 'PNG' WHEN 'gif' THEN 'GIF' END AS named_format,
    image_format IS DISTINCT FROM named_format AS mismatch
FROM uploads
"""
