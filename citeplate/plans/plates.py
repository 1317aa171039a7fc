"""Plans that analyse plate recognition accuracy and sighting locations."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.plans import common_sql as sql
from citeplate.plates import accuracy, activity, places, regions, sightings, spelling
from citeplate.sources.tables import load

# Haversine distance in kilometres between the positions of rows ``a`` and ``b``.
_HAVERSINE_KM = """2 * 6371 * asin(sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
))"""


def scan_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each scan's logged GPS tags to signed decimal degrees."""
    return places.scan_positions(load(spark, sf_dir, "scans"))


SCAN_POSITIONS_SQL = sql.POSITIONS


def ignored_vehicle_plates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find high-confidence plates that the indexes miss because only a photo's first vehicle is indexed."""
    return sightings.ignored_plates(load(spark, sf_dir, "scans"))


IGNORED_VEHICLE_PLATES_SQL = f"""
WITH likely AS (SELECT * FROM ({sql.CANDIDATES}) WHERE plate IS NOT NULL AND confidence >= 85)
SELECT seq, plate, digest, min(result_pos) AS result_pos, max(confidence) AS confidence
FROM likely ANTI JOIN (FROM likely WHERE result_pos = 0) USING (seq, plate) JOIN scans USING (seq) GROUP BY ALL
"""


def plate_threshold_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate plate precision and recall at six confidence thresholds against manually labelled photos."""
    return accuracy.evaluate_thresholds(
        load(spark, sf_dir, "scans"), load(spark, sf_dir, "plate_labels")
    )


PLATE_THRESHOLD_ACCURACY_SQL = f"""
WITH thresholds AS (SELECT unnest([70, 75, 80, 85, 90, 95]) AS threshold),
photos AS (SELECT * FROM ({sql.PHOTOS}) SEMI JOIN plate_labels USING (digest)),
accepted AS (
    SELECT DISTINCT threshold, digest, plate
    FROM photos JOIN ({sql.CANDIDATES}) USING (seq) JOIN thresholds ON confidence >= threshold
    WHERE result_pos = 0 QUALIFY bool_and(plate IS NOT NULL) OVER (PARTITION BY threshold, seq)
), right_ones AS (SELECT * FROM accepted SEMI JOIN plate_labels USING (digest, plate))
SELECT *, n_right / nullif(n_accepted, 0) AS precision_rate, n_found / nullif(n_photos, 0) AS recall_rate
FROM (
    SELECT threshold,
        (SELECT count(*) FROM accepted WHERE threshold = t.threshold) AS n_accepted,
        (SELECT count(*) FROM right_ones WHERE threshold = t.threshold) AS n_right,
        (SELECT count(*) FROM photos WHERE digest IN (SELECT digest FROM plate_labels WHERE plate NOTNULL)) AS n_photos,
        (SELECT count(DISTINCT digest) FROM right_ones WHERE threshold = t.threshold) AS n_found
    FROM thresholds t
)
"""


def calibrate_plate_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the calibrated probability that each candidate is the true plate, for held-out labelled photos."""
    return accuracy.calibrate_candidates(
        load(spark, sf_dir, "scans"), load(spark, sf_dir, "plate_labels")
    )


def plate_alias_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group sighted plates into connected components of alternative readings, each with its most frequent spelling."""
    return spelling.build_alias_groups(load(spark, sf_dir, "scans"))


PLATE_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED ({sql.SIGHTINGS}),
plates AS (SELECT plate, count(DISTINCT digest) AS n_photos FROM s GROUP BY plate),
rivals AS MATERIALIZED (SELECT DISTINCT a.plate AS here, b.plate AS there FROM s a JOIN s b USING (seq)),
reached AS (
    SELECT plate, plate AS member FROM plates UNION SELECT plate, there FROM reached JOIN rivals ON member = here
)
SELECT own.plate, own.n_photos, first(member ORDER BY other.n_photos DESC, member) AS main_plate, count(*) AS group_size
FROM reached JOIN plates own USING (plate) JOIN plates other ON other.plate = member GROUP BY ALL
"""


def plate_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order each plate's geotagged photos by time and flag impossible travel between them."""
    return places.tracks(load(spark, sf_dir, "scans"))


PLATE_TRACKS_SQL = f"""
WITH steps AS (
    SELECT plate, row_number() OVER (PARTITION BY plate ORDER BY taken_at, seq) AS step_no, seq, taken_at, lat, lon
    FROM (SELECT DISTINCT seq, plate FROM ({sql.SIGHTINGS}))
    JOIN ({sql.PHOTOS}) USING (seq) JOIN ({sql.VALID_POSITIONS}) USING (seq) WHERE taken_at IS NOT NULL
)
SELECT b.*, {_HAVERSINE_KM} AS km, (epoch_us(b.taken_at) - epoch_us(a.taken_at)) / 1e6 AS gap_seconds,
    coalesce(km > 1 AND km > 300 * gap_seconds / 3600, false) AS impossible
FROM steps b LEFT JOIN steps a ON a.plate = b.plate AND a.step_no = b.step_no - 1
"""


def plate_last_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plate's photo count, highest confidence and last known position."""
    return places.last_positions(load(spark, sf_dir, "scans"))


PLATE_LAST_POSITION_SQL = f"""
WITH s AS MATERIALIZED ({sql.SIGHTINGS})
FROM (SELECT plate, count(DISTINCT digest) AS n_photos, max(confidence) AS best_confidence FROM s GROUP BY plate)
LEFT JOIN (
    SELECT DISTINCT ON (plate) plate, seq AS last_seq, taken_at AS last_taken_at, lat AS last_lat, lon AS last_lon
    FROM s JOIN ({sql.VALID_POSITIONS}) USING (seq) WHERE taken_at IS NOT NULL ORDER BY plate, taken_at DESC, seq DESC
) USING (plate)
"""


def sighting_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count photos and distinct plates per grid cell at three resolutions."""
    return places.density_grid(load(spark, sf_dir, "scans"))


SIGHTING_DENSITY_GRID_SQL = f"""
SELECT cells_per_degree, floor(lat * cells_per_degree + 0.000001)::INT AS cell_lat,
    floor(lon * cells_per_degree + 0.000001)::INT AS cell_lon, count(DISTINCT seq) AS n_photos,
    count(DISTINCT seq) FILTER (plate IS NOT NULL) AS n_with_plate, count(DISTINCT plate) AS n_plates
FROM (SELECT seq, unnest([1, 10, 100]) AS cells_per_degree FROM ({sql.PHOTOS}))
JOIN ({sql.VALID_POSITIONS}) USING (seq) LEFT JOIN ({sql.SIGHTINGS}) USING (seq) GROUP BY ALL
"""


def plates_seen_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find vehicle pairs photographed within 200 metres and five minutes, and count the days they co-occur."""
    return places.find_co_occurrences(load(spark, sf_dir, "scans"))


PLATES_SEEN_TOGETHER_SQL = f"""
WITH photos AS MATERIALIZED (
    SELECT plate, epoch_us(taken_at) AS instant, lat, lon
    FROM ({sql.SIGHTINGS}) SEMI JOIN ({sql.PHOTOS}) USING (seq) JOIN ({sql.VALID_POSITIONS}) USING (seq) WHERE pos = 0
)
SELECT a.plate AS plate_a, b.plate AS plate_b, count(*) AS n_meetings,
    count(DISTINCT make_timestamp(least(a.instant, b.instant))::DATE) AS n_days
FROM photos a JOIN photos b ON b.instant BETWEEN a.instant - 300000000 AND a.instant + 300000000
WHERE {_HAVERSINE_KM} <= 0.2 GROUP BY a.plate, b.plate HAVING min(a.plate) < b.plate
"""


def cluster_photo_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each geotagged photo to the nearest of at most 20 cluster centroids."""
    return regions.cluster_photos_by_region(load(spark, sf_dir, "scans"))


def approx_distinct_plates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct plate counts."""
    return activity.estimate_daily_distinct_plates(load(spark, sf_dir, "scans"))
