"""Plans that load the supplier's delivery or merge it into a store initialised from the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.citations.deliveries import compare_counts
from citeplate.jobs import deliveries as jobs
from citeplate.plans import common_sql as sql
from citeplate.sources.sinks import write_concurrently
from citeplate.sources.tables import table_path
from citeplate.workspace import new_scratch_path


def load_patent_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the delivery's patent lines into typed records, skipping headers."""
    return jobs.load_patent_files(
        spark, table_path(sf_dir, "patent_lines"), new_scratch_path(spark, "loaded")
    )


LOAD_PATENT_FILES_SQL = (
    f"SELECT * FROM ({sql.TYPED_PATENT_LINES}) WHERE ipatent IS NOT NULL"
)


def load_citation_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every citation line in the delivery with its patent IDs and parse status."""
    return jobs.load_citation_files(
        spark, table_path(sf_dir, "citation_lines"), new_scratch_path(spark, "loaded")
    )


LOAD_CITATION_FILES_SQL = f"""
SELECT *, CASE WHEN coalesce(citing, cited) IS NULL THEN 'no_ids' WHEN citing IS NULL THEN 'no_citing'
    WHEN cited IS NULL THEN 'no_cited' ELSE 'ok' END AS status
FROM ({sql.TYPED_CITATION_LINES})
"""


def merge_patent_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the delivery into the patent table and return each record with its merge action."""
    store_path = new_scratch_path(spark, "store")
    jobs.import_patents(spark, table_path(sf_dir, "patents"), store_path)
    return _run_patent_merge(spark, sf_dir, store_path)


MERGE_PATENT_DELIVERY_SQL = f"""
WITH stored AS (SELECT DISTINCT * FROM patents WHERE ipatent IS NOT NULL), delivered AS (
    SELECT * EXCLUDE (line_no) FROM ({LOAD_PATENT_FILES_SQL}) QUALIFY line_no = max(line_no) OVER (PARTITION BY ipatent)
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN delivered USING (ipatent)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (ipatent)
UNION ALL SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM delivered EXCEPT FROM stored) SEMI JOIN stored USING (ipatent)
"""


def merge_citation_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivery into the citation table and return each pair with its merge action."""
    store_path = new_scratch_path(spark, "store")
    jobs.import_citations(spark, table_path(sf_dir, "citations"), store_path)
    return _run_citation_merge(spark, sf_dir, store_path)


MERGE_CITATION_DELIVERY_SQL = f"""
SELECT citing, cited,
    CASE count(line_no) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'resent' END AS action,
    min(line_no) AS first_line_no
FROM (FROM citations UNION ALL BY NAME FROM ({sql.TYPED_CITATION_LINES}))
WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY citing, cited
"""


def refresh_same_state_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the stored same-state counts before and after merging the delivery."""
    store_path = new_scratch_path(spark, "store")
    write_concurrently(
        spark,
        lambda: jobs.import_patents(spark, table_path(sf_dir, "patents"), store_path),
        lambda: jobs.import_citations(
            spark, table_path(sf_dir, "citations"), store_path
        ),
    )
    counts_before_df = jobs.refresh_same_state_counts(spark, store_path)
    write_concurrently(
        spark,
        lambda: _run_patent_merge(spark, sf_dir, store_path),
        lambda: _run_citation_merge(spark, sf_dir, store_path),
    )
    return compare_counts(
        counts_before_df, jobs.refresh_same_state_counts(spark, store_path)
    )


REFRESH_SAME_STATE_COUNTS_SQL = f"""
WITH records AS (
    SELECT DISTINCT false AS is_after, ipatent, country, postate FROM patents
    UNION ALL SELECT true, ipatent, country, postate FROM ({MERGE_PATENT_DELIVERY_SQL})
), pairs AS (
    SELECT DISTINCT false AS is_after, citing, cited FROM citations
    UNION ALL SELECT true, citing, cited FROM ({MERGE_CITATION_DELIVERY_SQL})
)
SELECT b.postate AS state,
    count(*) FILTER (NOT p.is_after) AS total_before,
    count(*) FILTER (NOT p.is_after AND a.postate = b.postate) AS same_before,
    count(*) FILTER (p.is_after) AS total_after,
    count(*) FILTER (p.is_after AND a.postate = b.postate) AS same_after
FROM pairs p JOIN records a ON (a.is_after, a.ipatent) = (p.is_after, citing)
JOIN records b ON (b.is_after, b.ipatent) = (p.is_after, cited)
WHERE citing IS NOT NULL AND cited IS NOT NULL
    AND contains(a.country, 'US') AND contains(b.country, 'US') AND b.postate <> ''
GROUP BY b.postate
"""


def _run_patent_merge(spark: SparkSession, sf_dir: str, store_path: str) -> DataFrame:
    delivery_path = table_path(sf_dir, "patent_lines")
    return jobs.merge_patent_delivery(
        spark, delivery_path, store_path, new_scratch_path(spark, "merge")
    )


def _run_citation_merge(spark: SparkSession, sf_dir: str, store_path: str) -> DataFrame:
    delivery_path = table_path(sf_dir, "citation_lines")
    return jobs.merge_citation_delivery(
        spark, delivery_path, store_path, new_scratch_path(spark, "merge")
    )
