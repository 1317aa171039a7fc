"""Plate recognition accuracy and calibration, measured against manually labelled photos."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)

from citeplate.functions.ratios import share
from citeplate.functions.reports import (
    first_vehicle_candidates,
    filter_by_confidence,
    parse_report_results,
)
from citeplate.operators.joins import lookup_join
from citeplate.operators.logistic import fit_probability
from citeplate.plates.sightings import get_first_scans
from citeplate.workspace import materialize

THRESHOLDS = (70, 75, 80, 85, 90, 95)
# Hold out a quarter of the photos from training, based on the first digit of the digest.
HOLDOUT_DIGEST_PATTERN = "^[0-3]"


def evaluate_thresholds(
    scans: DataFrame, labels: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute precision and recall at each confidence threshold over the labelled photos.

    Precision is the fraction of accepted ``digest, plate`` pairs that match a label. Recall is the fraction
    of photos with a labelled plate for which a correct plate was accepted.
    """
    photos = materialize(_get_labeled_photos(scans, labels))
    threshold_col = explode(lit(list(thresholds))).alias("threshold")
    plates = array_distinct(
        filter_by_confidence("candidates", col("threshold"))["plate"]
    )
    predictions = photos.select("*", threshold_col).select(
        "threshold", "digest", explode(plates).alias("plate")
    )
    counts = (
        _with_label_match(predictions, labels)
        .groupBy("threshold")
        .agg(
            count("*").alias("n_accepted"),
            count_if("is_right").alias("n_right"),
            count_distinct(when(col("is_right"), col("digest"))).alias("n_found"),
        )
    )
    totals = photos.agg(count_if("has_plate").alias("n_photos")).select(
        threshold_col, "n_photos"
    )
    return (
        totals.join(counts, "threshold", "left")
        .fillna(0)
        .select("threshold", "n_accepted", "n_right", "n_photos", "n_found")
        .withColumns(
            {
                "precision_rate": share("n_right", "n_accepted"),
                "recall_rate": share("n_found", "n_photos"),
            }
        )
    )


def calibrate_candidates(scans: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a logistic model and score each holdout candidate with its ``probability`` of being correct.

    Unlike a fixed threshold, the model takes the other candidates in the same report into account.
    """
    ranked = _get_labeled_photos(scans, labels).withColumn(
        "ranking", sort_array("candidates.confidence", asc=False)
    )
    candidates = (
        ranked.select(
            "digest",
            "ranking",
            posexplode("candidates").alias("candidate_pos", "candidate"),
        )
        .select("digest", "candidate_pos", "candidate.*", "ranking")
        .dropna(subset=["plate", "confidence"])
    )
    examples = materialize(_with_label_match(candidates, labels))

    confidence = col("confidence")
    top_confidence = get("ranking", 0)
    second_confidence = get("ranking", 1)
    features = [
        F.round(confidence),
        confidence == top_confidence,
        F.round(top_confidence - confidence),
        when(confidence == top_confidence, F.round(top_confidence - second_confidence)),
        second_confidence.isNull(),
        col("plate").rlike(r"\A[A-Z0-9]+\z"),
    ]
    is_holdout = col("digest").rlike(HOLDOUT_DIGEST_PATTERN)
    probability = fit_probability(examples.filter(~is_holdout), features, "is_right")
    return examples.filter(is_holdout).select(
        "digest",
        "candidate_pos",
        "plate",
        "confidence",
        "is_right",
        probability.alias("probability"),
    )


def _get_labeled_photos(scans: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``digest, has_plate, candidates`` for the photos in both tables. Only their reports are parsed."""
    photo_labels = labels.groupBy("digest").agg((count("plate") > 0).alias("has_plate"))
    photos = get_first_scans(
        lookup_join(scans.select("digest", "seq", "report"), photo_labels, "digest")
    )
    return photos.select(
        "digest",
        "has_plate",
        first_vehicle_candidates(parse_report_results("report")).alias("candidates"),
    )


def _with_label_match(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_right``: whether a ``digest, plate`` prediction matches any of the photo's labels."""
    ground_truth = labels.select(
        "digest", "plate", lit(True).alias("is_right")
    ).distinct()
    return predictions.join(ground_truth, ["digest", "plate"], "left").fillna(
        {"is_right": False}
    )
