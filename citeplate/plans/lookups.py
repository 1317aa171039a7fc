"""Plans over the ``key,value`` records and their lookup file."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.jobs import lookups as jobs
from citeplate.lookups import profile, totals
from citeplate.plans import common_sql as sql
from citeplate.sources.tables import load, table_path
from citeplate.workspace import new_scratch_path


def lookup_adjusted_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the matching lookup amount to each record's value and sum the results per key."""
    records_path = table_path(sf_dir, "record_lines")
    lookup_path = table_path(sf_dir, "lookup_lines")
    return jobs.lookup_adjusted_sum(
        spark, records_path, lookup_path, new_scratch_path(spark, "totals")
    )


LOOKUP_ADJUSTED_SUM_SQL = f"SELECT record_key, total FROM ({sql.ADJUSTED_TOTALS})"


def lookup_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each key's match status against the lookup file and its latest lookup amount."""
    amounts_df = totals.get_latest_amounts(
        totals.parse_lookup_lines(load(spark, sf_dir, "lookup_lines"))
    )
    return totals.compute_lookup_coverage(
        totals.parse_records(load(spark, sf_dir, "record_lines")), amounts_df
    )


LOOKUP_COVERAGE_SQL = f"""
SELECT record_key, coalesce(n, 0) AS n_records, coalesce(s, 0)::BIGINT AS value_sum,
    coalesce(n_listings, 0) AS n_listings, amount,
    CASE WHEN n IS NULL THEN 'unused' WHEN amount IS NULL THEN 'missed' ELSE 'matched' END AS status
FROM (SELECT record_key, count(*) AS n, sum(value) AS s FROM ({sql.RECORDS}) GROUP BY record_key)
FULL JOIN ({sql.AMOUNTS}) USING (record_key)
"""


def check_field_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines by file and number of fields for the three two-field inputs."""
    input_paths = [
        table_path(sf_dir, name)
        for name in ("record_lines", "lookup_lines", "citation_lines")
    ]
    return jobs.check_field_counts(
        spark, input_paths, new_scratch_path(spark, "checked")
    )


CHECK_FIELD_COUNTS_SQL = f"""
SELECT source, file_name, n_fields, count(*) AS n_lines, min(line_no) AS first_line_no, n_fields = 2 AS accepted
FROM (
    SELECT *, len({sql.SPLIT_FIELDS})::INT AS n_fields
    FROM (
        SELECT 'record_lines' AS source, * FROM record_lines
        UNION ALL SELECT 'lookup_lines', * FROM lookup_lines
        UNION ALL SELECT 'citation_lines', * FROM citation_lines
    )
)
GROUP BY source, file_name, n_fields
"""


def approx_frequent_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys that occur in at least 0.1% of the record lines, with approximate counts."""
    return profile.frequent_keys(load(spark, sf_dir, "record_lines"))
