"""Extract sightings: one row per high-confidence plate candidate for a photo's first vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, posexplode, sort_array

from citeplate.functions import ColumnOrName
from citeplate.functions.reports import (
    DEFAULT_THRESHOLD,
    first_vehicle_candidates,
    filter_by_confidence,
    parse_report_results,
    extract_plates,
)
from citeplate.operators.dedupe import first_per_key, min_pair_per_key

SIGHTINGS_SCHEMA = "seq bigint, pos int, filename string, digest string, plate string, confidence double"
SIGHTING_COLUMNS = ["seq", "pos", "filename", "digest", "plate", "confidence"]


def explode_plates(rows: DataFrame, plates_col: ColumnOrName = "plates") -> DataFrame:
    """Explode the plates array into one row per plate, adding ``pos`` (array index), ``plate`` and ``confidence``."""
    return rows.select("*", posexplode(plates_col).alias("pos", "_plate")).select(
        *rows.columns, "pos", "_plate.*"
    )


def sightings(scans: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Extract sightings from scan reports, keeping the scan columns. Duplicates are preserved."""
    return explode_plates(scans, extract_plates("report", threshold))


def with_parsed_report(
    scans: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Parse each scan's report, adding an ``is_readable`` flag and the high-confidence ``plates``."""
    parsed_columns = {
        "is_readable": col("_results").isNotNull(),
        "plates": filter_by_confidence(first_vehicle_candidates("_results"), threshold),
    }
    return (
        scans.withColumn("_results", parse_report_results("report"))
        .withColumns(parsed_columns)
        .drop("_results")
    )


def plates_per_scan(
    scans: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Like ``sightings``, but deduplicate plates within each report, keeping the highest confidence."""
    ranked = scans.withColumn(
        "_ranked", sort_array(extract_plates("report", threshold), asc=False)
    )
    deduplicated = F.filter(
        "_ranked", lambda x, i: ~x["plate"].eqNullSafe(get("_ranked", i - 1)["plate"])
    )
    return ranked.select(*scans.columns, inline(deduplicated))


def distinct_sightings(rows: DataFrame) -> DataFrame:
    """Deduplicate on ``filename, digest, plate, confidence``. The indexes only need the first sighting of each."""
    return min_pair_per_key(rows, SIGHTING_COLUMNS[2:], "seq", "pos").select(
        *SIGHTING_COLUMNS
    )


def get_first_scans(scans: DataFrame) -> DataFrame:
    """Return the scan with the lowest ``seq`` for each photo. Select the columns you need before calling."""
    return first_per_key(scans, ["digest"], "seq")


def ignored_plates(scans: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Return high-confidence plates that aren't indexed because they don't belong to the first vehicle.

    One row per scan and plate, with the first result in which it meets the threshold and its highest confidence.
    Here the threshold is applied to each candidate independently.
    """
    return (
        scans.select(
            "seq",
            "digest",
            posexplode(parse_report_results("report")).alias("result_pos", "result"),
        )
        .select("seq", "digest", "result_pos", inline("result.candidates"))
        .filter(col("plate").isNotNull() & (col("confidence") >= threshold))
        .groupBy("seq", "plate", "digest")
        .agg(
            F.min("result_pos").alias("result_pos"),
            F.max("confidence").alias("confidence"),
        )
        .filter("result_pos > 0")
    )
