"""Data quality checks for patent and citation defects that distort the locality metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, map_filter

from citeplate.citations import graph

# Each check is a SQL expression over a deduplicated row that returns how many of its ``copies`` fail.
CITATION_CHECKS = {
    "null_end": "if(citing IS NULL OR cited IS NULL, copies, 0)",
    "self_citation": "if(citing = cited, copies, 0)",
    "repeated_citation": "copies - 1",
    "unknown_citing": "if(citing IS NOT NULL AND citing_known IS NULL, copies, 0)",
    "unknown_cited": "if(cited IS NOT NULL AND cited_known IS NULL, copies, 0)",
    "cites_later_patent": "if(cited_gdate > citing_gdate, copies, 0)",
}
PATENT_CHECKS = {
    "null_patent_id": "if(ipatent IS NULL, copies, 0)",
    "repeated_patent": "if(ipatent IS NULL, 0, copies - 1)",
    "us_without_state": "if(domestic AND ifnull(postate, '') = '', copies, 0)",
    "loose_us_match": f"if(domestic AND country != '{graph.DOMESTIC_COUNTRY}', copies, 0)",
}


def find_invalid_citations(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Return ``citing, cited, copies, failed`` for the citations that fail any of ``CITATION_CHECKS``.

    ``failed`` maps each failed check to the number of the row's copies that fail it.
    """
    patent_nodes = graph.nodes(patents, "gdate", lit(True).alias("known"))
    joined = graph.count_and_join_endpoints(citations, patent_nodes)
    return _filter_failed_rows(joined, CITATION_CHECKS).select(
        "citing", "cited", "copies", "failed"
    )


def find_invalid_patents(patents: DataFrame) -> DataFrame:
    """Return ``ipatent, country, postate, copies, failed`` for the patents that fail any of ``PATENT_CHECKS``."""
    record_counts = patents.groupBy("ipatent", "country", "postate").agg(
        count("*").alias("copies")
    )
    return _filter_failed_rows(
        record_counts.withColumn("domestic", graph.is_domestic()), PATENT_CHECKS
    ).drop("domestic")


def summarize_check_failures(
    invalid_citations: DataFrame, invalid_patents: DataFrame
) -> DataFrame:
    """Return ``check_name, n_rows`` for every check, including those with no failures."""
    check_names = [*CITATION_CHECKS, *PATENT_CHECKS]
    failures = invalid_citations.select("failed").union(
        invalid_patents.select("failed")
    )
    totals = failures.selectExpr(
        *(f"zeroifnull(sum(failed['{name}'])) AS {name}" for name in check_names)
    )
    return totals.unpivot([], check_names, "check_name", "n_rows")


def _filter_failed_rows(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    map_entries = ", ".join(
        f"'{name}', {check_expr}" for name, check_expr in checks.items()
    )
    failed = map_filter(
        expr(f"map({map_entries})"), lambda _, n_failures: n_failures > 0
    )
    return df.filter(f"greatest({', '.join(checks.values())}) > 0").withColumn(
        "failed", failed
    )
