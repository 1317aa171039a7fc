"""Scanning activity over time: hourly counts, distinct plates per day, and each plate's visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    size,
    unix_date,
    xxhash64,
)

from citeplate.functions.ratios import share
from citeplate.functions.times import to_micros, micros_between, time_bucket, utc_date
from citeplate.plates.sightings import plates_per_scan, sightings, with_parsed_report

HOURLY_COUNTS_SCHEMA = "hour_start timestamp, n_scans bigint, n_with_plate bigint, n_unreadable bigint, plate_rate double"
VISITS_SCHEMA = "plate string, first_at timestamp, last_at timestamp, n_scans bigint, best_confidence double"

# Session gap: a visit ends when a plate is not photographed for longer than this.
VISIT_GAP = timedelta(minutes=30)
# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


def hourly_counts(scans: DataFrame) -> DataFrame:
    """Aggregate scans by UTC upload hour into ``HOURLY_COUNTS_SCHEMA`` rows. ``scans`` may be a stream."""
    return (
        with_parsed_report(scans)
        .groupBy(F.window("uploaded_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("n_scans"),
            count_if(size("plates") > 0).alias("n_with_plate"),
            count_if(~col("is_readable")).alias("n_unreadable"),
        )
        .withColumn("plate_rate", share("n_with_plate", "n_scans"))
    )


def estimate_daily_distinct_plates(scans: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct plate counts by UTC upload date.

    The sightings are read once to build one sketch per day. The window functions only merge those sketches.
    """
    daily = (
        sightings(scans.filter(col("uploaded_at").isNotNull()))
        .groupBy(utc_date("uploaded_at").alias("upload_date"))
        .agg(
            count("*").alias("n_sightings"),
            hll_sketch_agg(xxhash64("plate"), SKETCH_BITS).alias("sketch"),
        )
    )
    window = Window.orderBy(unix_date("upload_date"))
    sketches = {
        "plates_day": col("sketch"),
        "plates_week": hll_union_agg("sketch").over(window.rangeBetween(-6, 0)),
        "plates_so_far": hll_union_agg("sketch").over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        ),
    }
    return daily.withColumns(
        {name: hll_sketch_estimate(sketch) for name, sketch in sketches.items()}
    ).drop("sketch")


def visits(scans: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionise each plate's sightings by capture time into ``VISITS_SCHEMA`` rows, splitting on gaps over ``gap``."""
    single_scan_visits = plates_per_scan(
        scans.filter(col("taken_at").isNotNull())
    ).selectExpr(
        "plate",
        "taken_at AS first_at",
        "taken_at AS last_at",
        "1L AS n_scans",
        "confidence AS best_confidence",
    )
    return merge_visits(single_scan_visits, gap)


def merge_visits(parts: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge a plate's partial visits that overlap or are at most ``gap`` apart. They must not share a scan.

    Partial visits that start in the same time bucket of width ``gap`` always belong to the same visit, so
    they are pre-aggregated. The window then processes at most one row per bucket, even for a hot key.
    """
    agg_exprs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_scans").alias("n_scans"),
        F.max("best_confidence").alias("best_confidence"),
    )
    buckets = parts.groupBy("plate", time_bucket("first_at", gap).alias("period")).agg(
        *agg_exprs
    )

    window = Window.partitionBy("plate").orderBy("period")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "follows_gap", micros_between(previous_end, "first_at") > to_micros(gap)
    )
    numbered = flagged.withColumn("visit_no", count_if("follows_gap").over(window))
    return numbered.groupBy("plate", "visit_no").agg(*agg_exprs).drop("visit_no")
