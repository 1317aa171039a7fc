"""Plans over 5% samples of the citation graph."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.citations import samples
from citeplate.jobs import locality as jobs
from citeplate.operators.sampling import DEFAULT_SEED
from citeplate.plans import common_sql as sql
from citeplate.plans.inputs import get_graph_paths, load_graph_tables
from citeplate.sources.tables import table_path
from citeplate.workspace import new_scratch_path


def sample_citation_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return citations to or from a deterministic sample of patents, with one row per sampled endpoint."""
    output_paths = new_scratch_path(spark, "patents"), new_scratch_path(
        spark, "citations"
    )
    return jobs.sample_citation_graph(spark, *get_graph_paths(sf_dir), *output_paths)


SAMPLE_CITATION_GRAPH_SQL = f"""
WITH sampled AS (SELECT ipatent FROM patents WHERE {sql.IS_SAMPLED})
SELECT citing, cited, 'citing' AS matched_end FROM citations WHERE citing IN (FROM sampled)
UNION ALL SELECT citing, cited, 'cited' FROM citations WHERE citing IS NOT NULL AND cited IN (FROM sampled)
"""


def sampled_same_state_percent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and reload the deterministic sample, then compute its same-state percentage."""
    output_paths = new_scratch_path(spark, "sample"), new_scratch_path(spark, "percent")
    return jobs.sampled_same_state_percent(
        spark, *get_graph_paths(sf_dir), *output_paths
    )


SAMPLED_SAME_STATE_PERCENT_SQL = sql.with_pct(f"""
WITH sampled AS (SELECT ipatent, postate AS state FROM patents WHERE contains(country, 'US') AND {sql.IS_SAMPLED})
SELECT b.state, 2 * count(*) AS total, 2 * count(*) FILTER (a.state = b.state) AS same
FROM citations JOIN sampled a ON citing = a.ipatent JOIN sampled b ON cited = b.ipatent
WHERE b.state <> '' GROUP BY b.state
""")


def sample_error_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state's same-state percentage in the deterministic sample with that of the full graph."""
    return samples.compute_sampling_error(*load_graph_tables(spark, sf_dir))


SAMPLE_ERROR_BY_STATE_SQL = f"""
WITH domestic AS (SELECT *, {sql.IS_SAMPLED} AS sampled FROM ({sql.KNOWN_PATENTS}) WHERE contains(country, 'US'))
SELECT b.state, count(*) AS total, count(*) FILTER (a.state = b.state) / total * 100 AS pct,
    count(*) FILTER (a.sampled AND b.sampled) AS sample_total,
    count(*) FILTER (a.sampled AND b.sampled AND a.state = b.state) / nullif(sample_total, 0) * 100 AS sample_pct,
    sample_pct - pct AS pct_gap
FROM citations JOIN domestic a ON citing = a.ipatent JOIN domestic b ON cited = b.ipatent
WHERE b.state IS NOT NULL GROUP BY b.state
"""


def sample_patents_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a uniform random sample of the patent records, with all columns."""
    return jobs.sample_patents(
        spark,
        table_path(sf_dir, "patents"),
        new_scratch_path(spark, "sample"),
        seed=DEFAULT_SEED,
    )


def estimate_same_state_percent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each state's same-state percentage and its standard error from a random sample of citations."""
    return samples.estimate_percent(*load_graph_tables(spark, sf_dir))
