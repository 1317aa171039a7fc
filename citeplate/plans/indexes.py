"""Plans that build the plate indexes from the scan log and serve the logged requests."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.jobs import indexes as jobs
from citeplate.jobs import stores
from citeplate.plans import common_sql as sql
from citeplate.plates import indexes, requests, spelling
from citeplate.plates.sightings import sightings
from citeplate.sources.tables import load, table_path
from citeplate.workspace import new_scratch_path

# Selects the scans that are already indexed before the incremental merge.
STORED_SCANS_FILTER = "uploaded_at < TIMESTAMP '2025-04-01 00:00:00Z'"
EARLY_REQUESTS_FILTER = "requested_at < TIMESTAMP '2025-04-01 00:00:00Z'"
RETENTION_DATE = "2025-03-15"


def plate_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per high-confidence plate in the scan reports."""
    return jobs.extract_sightings(
        spark, table_path(sf_dir, "scans"), new_scratch_path(spark, "sightings")
    )


PLATE_SIGHTINGS_SQL = (
    f"SELECT seq, pos, filename, digest, plate, confidence FROM ({sql.SIGHTINGS})"
)


def index_plates_by_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the index that maps a photo's digest to its plates."""
    return _build_index(spark, sf_dir, indexes.PLATES_BY_DIGEST)


INDEX_PLATES_BY_DIGEST_SQL = f"""
SELECT index_key AS digest, list_pos, entry AS plate, confidence
FROM ({sql.INDEX_LISTS}) WHERE index_name = 'plates_by_digest'
"""


def index_plates_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the index that maps a file name to the plates in all photos with that name."""
    return _build_index(spark, sf_dir, indexes.PLATES_BY_NAME)


INDEX_PLATES_BY_NAME_SQL = f"""
SELECT index_key AS filename, list_pos, entry AS plate, confidence
FROM ({sql.INDEX_LISTS}) WHERE index_name = 'plates_by_name'
"""


def index_digests_by_plate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the index that maps a plate to the digests of the photos it appears in."""
    return _build_index(spark, sf_dir, indexes.DIGESTS_BY_PLATE)


INDEX_DIGESTS_BY_PLATE_SQL = f"""
SELECT index_key AS plate, list_pos, entry AS digest FROM ({sql.INDEX_LISTS}) WHERE index_name = 'digests_by_plate'
"""


def index_names_by_plate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the index that maps a plate to the file names of the photos it appears in."""
    return _build_index(spark, sf_dir, indexes.NAMES_BY_PLATE)


INDEX_NAMES_BY_PLATE_SQL = f"""
SELECT index_key AS plate, list_pos, entry AS filename FROM ({sql.INDEX_LISTS}) WHERE index_name = 'names_by_plate'
"""


def index_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full posting list for each distinct lookup, read from stored indexes."""
    build_path = new_scratch_path(spark, "built")
    jobs.build_indexes(spark, table_path(sf_dir, "scans"), build_path)
    requests_path = table_path(sf_dir, "index_requests")
    return jobs.answer_lookups(
        spark,
        f"{build_path}/indexes",
        requests_path,
        new_scratch_path(spark, "answers"),
    )


INDEX_LOOKUP_SQL = f"""
SELECT index_name, index_key, list_pos, entry, confidence, n_requests
FROM (SELECT index_name, index_key, count(*) AS n_requests FROM index_requests GROUP BY ALL)
LEFT JOIN ({sql.INDEX_LISTS}) USING (index_name, index_key)
"""


def results_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the JSON response per distinct lookup of a known index, split into fragments to concatenate if long."""
    results_df = requests.look_up(
        _build_all_indexes(spark, sf_dir), load(spark, sf_dir, "index_requests")
    )
    return requests.build_response_fragments(results_df)


def index_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requested slice of the posting list for each distinct paginated lookup."""
    return requests.get_slices(
        _build_all_indexes(spark, sf_dir), load(spark, sf_dir, "index_requests")
    )


INDEX_SLICE_SQL = f"""
SELECT index_name, index_key, start_pos, end_pos, list_pos, entry, confidence
FROM (
    SELECT DISTINCT index_name, index_key, coalesce(start_pos, 0) AS start_pos, coalesce(end_pos, -1) AS end_pos
    FROM index_requests
)
JOIN (SELECT *, count(*) OVER (PARTITION BY index_name, index_key) AS n FROM ({sql.INDEX_LISTS}))
    USING (index_name, index_key)
WHERE list_pos BETWEEN start_pos + if(start_pos < 0, n, 0) AND end_pos + if(end_pos < 0, n, 0)
"""


def index_has_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each request's key exists in the requested index."""
    postings_df = indexes.build_postings(sightings(load(spark, sf_dir, "scans")))
    return requests.check_keys_indexed(
        postings_df, load(spark, sf_dir, "index_requests")
    )


INDEX_HAS_KEY_SQL = f"""
SELECT request_id, (index_name, index_key) IN (SELECT (index_name, index_key) FROM ({sql.POSTINGS})) AS indexed
FROM index_requests
"""


def index_lookup_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each request, count the matching entries uploaded as of the request time and those uploaded later."""
    return requests.count_items_as_of_request(
        sightings(load(spark, sf_dir, "scans")), load(spark, sf_dir, "index_requests")
    )


INDEX_LOOKUP_AS_OF_SQL = f"""
SELECT request_id, count(*) FILTER (added_at <= requested_at) AS n_then,
    count(*) FILTER (added_at > requested_at) AS n_later,
    max(added_at) FILTER (added_at <= requested_at) AS last_added_at
FROM index_requests LEFT JOIN (
    SELECT index_name, index_key, entry, confidence, min(uploaded_at) AS added_at FROM ({sql.POSTINGS}) GROUP BY ALL
) USING (index_name, index_key)
GROUP BY request_id
"""


def fuzzy_plate_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the sighted plates within edit distance 1 of each requested plate."""
    plate_requests_df = requests.get_plate_requests(
        load(spark, sf_dir, "index_requests")
    )
    return spelling.find_fuzzy_matches(
        sightings(load(spark, sf_dir, "scans")), plate_requests_df
    )


# DuckDB's built-in edit distance counts bytes, so compare code points position by position instead.
FUZZY_PLATE_LOOKUP_SQL = f"""
WITH asked AS (
    SELECT DISTINCT index_key AS a FROM index_requests WHERE index_name IN ('digests_by_plate', 'names_by_plate')
), sighted AS (SELECT plate AS b, count(DISTINCT digest) AS n_photos FROM ({sql.SIGHTINGS}) GROUP BY plate),
asked_cuts AS (
    SELECT a, substr(a, 1, n) AS head, unnest([substr(a, n + 1), substr(a, n + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(a) + 1)) AS n FROM asked)
), sighted_cuts AS (
    SELECT b, n_photos, substr(b, 1, n) AS head, unnest([substr(b, n + 1), substr(b, n + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(b) + 1)) AS n FROM sighted)
)
SELECT DISTINCT a AS asked_plate, b AS plate, (a <> b)::INT AS distance, n_photos
FROM asked_cuts JOIN sighted_cuts USING (head, tail)
"""


def approx_index_key_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each distinct lookup against an approximate membership filter of its index's keys."""
    build_path = new_scratch_path(spark, "built")
    jobs.build_key_filters(spark, table_path(sf_dir, "scans"), build_path)
    requests_path = table_path(sf_dir, "index_requests")
    return jobs.screen_lookups(
        spark,
        f"{build_path}/filters",
        requests_path,
        new_scratch_path(spark, "screened"),
    )


def merge_index_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the plate-to-photo index from scans through March 2025, then upsert all remaining scans."""
    scans_path = table_path(sf_dir, "scans")
    index_path = new_scratch_path(spark, "index")
    jobs.merge_index_increment(spark, scans_path, index_path, where=STORED_SCANS_FILTER)
    return jobs.merge_index_increment(
        spark, scans_path, index_path, where=f"({STORED_SCANS_FILTER}) IS NOT TRUE"
    )


MERGE_INDEX_INCREMENT_SQL = f"""
SELECT plate, digest, min(seq) AS first_seq, count(DISTINCT seq) AS n_scans, max(confidence) AS best_confidence,
    CASE count(*) FILTER (uploaded_at < TIMESTAMPTZ '2025-04-01 00:00:00+00')
        WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END AS action
FROM ({sql.SIGHTINGS}) GROUP BY plate, digest
"""


def serve_stored_indexes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve key existence checks and paginated lookups from stored indexes before and after merging April's scans."""
    store_path = new_scratch_path(spark, "store")
    result_dfs = []
    for predicate in ("IS TRUE", "IS NOT TRUE"):
        stores.merge_scans(
            spark,
            table_path(sf_dir, "scans"),
            store_path,
            where=f"({STORED_SCANS_FILTER}) {predicate}",
        )
        requests_path = table_path(sf_dir, "index_requests")
        output_path = new_scratch_path(spark, "answers")
        result_dfs.append(
            stores.serve_lookups(
                spark,
                store_path,
                requests_path,
                output_path,
                where=f"({EARLY_REQUESTS_FILTER}) {predicate}",
            )
        )
    return DataFrame.union(*result_dfs)


SERVE_STORED_INDEXES_SQL = f"""
WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY index_version, index_name, index_key) AS n FROM (
        SELECT 1 AS index_version, * FROM ({sql.build_index_lists_sql("uploaded_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'")})
        UNION ALL SELECT 2, * FROM ({sql.INDEX_LISTS})
    )
), asked AS (
    SELECT if(requested_at < TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 2) AS index_version, index_name, index_key,
        coalesce(start_pos, 0) AS start_pos, coalesce(end_pos, -1) AS end_pos, count(*) AS n_requests
    FROM index_requests GROUP BY ALL
)
SELECT a.index_version, a.index_name, a.index_key, start_pos, end_pos,
    (a.index_version, a.index_name, a.index_key) IN (SELECT (index_version, index_name, index_key) FROM lists)
        AS indexed,
    list_pos, entry, confidence, n_requests
FROM asked a LEFT JOIN lists l
    ON a.index_version = l.index_version AND a.index_name = l.index_name AND a.index_key = l.index_key
    AND list_pos BETWEEN start_pos + if(start_pos < 0, n, 0) AND end_pos + if(end_pos < 0, n, 0)
"""


def expire_indexed_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored index entry's position before and after expiring scans through 14 March 2025."""
    scans_path = table_path(sf_dir, "scans")
    store_path = new_scratch_path(spark, "store")
    stores.merge_scans(spark, scans_path, store_path)
    return stores.expire_scans(spark, store_path, scans_path, RETENTION_DATE)


EXPIRE_INDEXED_SCANS_SQL = f"""
SELECT o.index_name, o.index_key, o.list_pos AS old_pos, o.entry, o.confidence, n.list_pos AS new_pos
FROM ({sql.INDEX_LISTS}) o
LEFT JOIN ({sql.build_index_lists_sql(f"(uploaded_at < TIMESTAMPTZ '{RETENTION_DATE} 00:00:00+00') IS NOT TRUE")}) n
    ON o.index_name = n.index_name AND o.index_key = n.index_key AND o.entry = n.entry
    AND o.confidence IS NOT DISTINCT FROM n.confidence
"""


def photo_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find file names shared by different photos, and photos uploaded under multiple names."""
    return indexes.find_name_conflicts(load(spark, sf_dir, "scans"))


PHOTO_NAME_CONFLICTS_SQL = """
SELECT * FROM (
    SELECT 'shared_name' AS kind, filename AS conflict_key, count(DISTINCT digest) AS n_variants,
        count(*) AS n_scans, min(seq) AS first_seq, max(seq) AS last_seq
    FROM scans GROUP BY filename
    UNION ALL
    SELECT 'renamed_photo', digest, count(DISTINCT filename), count(*), min(seq), max(seq) FROM scans GROUP BY digest
) WHERE n_variants >= 2
"""


def _build_all_indexes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.build_indexes(
        spark, table_path(sf_dir, "scans"), new_scratch_path(spark, "built")
    )


def _build_index(spark: SparkSession, sf_dir: str, index: indexes.Index) -> DataFrame:
    posting_lists_df = jobs.build_indexes(
        spark,
        table_path(sf_dir, "scans"),
        new_scratch_path(spark, "built"),
        only=index.name,
    )
    return indexes.select_index(posting_lists_df, index)
