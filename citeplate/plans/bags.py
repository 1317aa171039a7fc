"""Plans that collect rows into bags (array columns) or explode bags into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from citeplate.operators.bags import cogroup, flatten, paged_bags
from citeplate.plans.inputs import load_graph_tables
from citeplate.sources.tables import load


def citer_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect the citing patents for each cited patent, in ascending order and in pages of 1,000."""
    citations = load(spark, sf_dir, "citations").filter(col("citing").isNotNull())
    return paged_bags(citations, "cited", "citing").toDF(
        "cited", "page_no", "citers", "n_citations"
    )


CITER_LISTS_SQL = """
SELECT cited, (place // 1000)::INT AS page_no, list(citing ORDER BY citing) AS citers, n_citations
FROM (
    SELECT *, row_number() OVER (PARTITION BY cited ORDER BY citing) - 1 AS place,
        count(*) OVER (PARTITION BY cited) AS n_citations
    FROM citations WHERE citing IS NOT NULL
)
GROUP BY cited, page_no, n_citations
"""


def group_to_bags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect patent numbers by state, in pages of 1,000. Patents with a null state form their own group."""
    return paged_bags(load(spark, sf_dir, "patents"), "postate", "ipatent")


GROUP_TO_BAGS_SQL = """
SELECT postate, (place // 1000)::INT AS page_no, list(ipatent ORDER BY ipatent NULLS FIRST) AS bag, n_values
FROM (
    SELECT postate, ipatent, row_number() OVER (PARTITION BY postate ORDER BY ipatent NULLS FIRST) - 1 AS place,
        count(*) OVER (PARTITION BY postate) AS n_values
    FROM patents
)
GROUP BY postate, page_no, n_values
"""


def flatten_bag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each scan's latitude tag into one row per fraction, to help find cameras that write invalid values."""
    fractions = flatten(
        load(spark, sf_dir, "scans").select("seq", "gps.latitude"),
        "latitude",
        "fraction",
    )
    return fractions.select("seq", "fraction.*")


FLATTEN_BAG_SQL = "SELECT seq, unnest(gps.latitude, recursive := true) FROM scans"


def cogroup_patent_citations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cogroup each citing patent's records and cited patent numbers into one row with two arrays."""
    patents, citations = load_graph_tables(spark, sf_dir)
    outgoing_citations = citations.withColumnRenamed("citing", "ipatent")
    cogrouped_df = cogroup(
        patents,
        outgoing_citations,
        "ipatent",
        struct("gyear", "country", "postate"),
        "cited",
    )
    return cogrouped_df.toDF("ipatent", "patent_bag", "cited_bag")


COGROUP_PATENT_CITATIONS_SQL = """
FROM (SELECT ipatent, list(struct_pack(gyear, country, postate)) AS patent_bag FROM patents GROUP BY ipatent)
JOIN (SELECT citing AS ipatent, list(cited ORDER BY cited NULLS FIRST) AS cited_bag FROM citations GROUP BY citing)
USING (ipatent)
"""


def cogroup_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cogroup each manually labeled photo's distinct filenames and distinct labels into one row with two arrays."""
    filenames = load(spark, sf_dir, "scans").select("digest", "filename").distinct()
    labels = load(spark, sf_dir, "plate_labels").distinct()
    return cogroup(filenames, labels, "digest", "filename", "plate").toDF(
        "digest", "filenames", "labels"
    )


COGROUP_INNER_SQL = """
FROM (SELECT digest, list(DISTINCT filename ORDER BY filename) AS filenames FROM scans GROUP BY digest)
JOIN (SELECT digest, list(DISTINCT plate ORDER BY plate NULLS FIRST) AS labels FROM plate_labels GROUP BY digest)
USING (digest)
"""
