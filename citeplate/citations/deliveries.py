"""Parse the supplier's text deliveries and merge them into the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from citeplate import schemas
from citeplate.citations import graph, locality
from citeplate.operators.dedupe import last_per_key
from citeplate.operators.sizing import limit_partition_size
from citeplate.operators.upsert import upsert
from citeplate.sources.stored import StoredTable, upsert_by
from citeplate.sources.text import parse_delimited
from citeplate.workspace import materialize, materialize_and_measure

# Matches the rows from ``_compare_patent_versions`` that exist in only one of the two versions.
_IS_STATE_CHANGED = "old_copies = 0 OR new_copies = 0"


def parse_patent_lines(lines: DataFrame) -> DataFrame:
    """Add the 23 typed columns. ``ipatent`` is null for headers and other lines without a patent ID."""
    return parse_delimited(lines, schemas.PATENT_FIELDS)


def parse_citation_lines(lines: DataFrame) -> DataFrame:
    """Add ``citing``, ``cited`` and a ``status``: ``ok``, ``no_citing``, ``no_cited`` or ``no_ids``."""
    no_citing = col("citing").isNull()
    no_cited = col("cited").isNull()
    status = (
        when(no_citing & no_cited, "no_ids")
        .when(no_citing, "no_citing")
        .when(no_cited, "no_cited")
    )
    pairs = parse_delimited(lines, schemas.CITATION_FIELDS, keep_quotes=True)
    return pairs.withColumn("status", status.otherwise("ok"))


class CitationStore:
    """Stored tables of deduplicated patents and citations, and the same-state counts derived from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.patents = StoredTable(
            spark, f"{path}/patents", schemas.PATENTS_SCHEMA, upsert_by("ipatent")
        )
        self.citations = StoredTable(
            spark, f"{path}/citations", schemas.CITATIONS_SCHEMA
        )
        self.counts = StoredTable(
            spark, f"{path}/same_state_counts", locality.STATE_COUNTS_SCHEMA
        )

    def import_patents(self, patents: DataFrame) -> None:
        """Run the initial load of the patent table, dropping duplicates and rows with a null patent ID."""
        _overwrite_table(
            self.patents, patents.filter(col("ipatent").isNotNull()).distinct()
        )

    def import_citations(self, citations: DataFrame) -> None:
        """Run the initial load of the citation table, dropping duplicates and rows with a null endpoint."""
        _overwrite_table(self.citations, citations.dropna().distinct())

    def merge_patents(self, parsed_lines: DataFrame) -> DataFrame:
        """Upsert the last delivered record per patent ID, overwriting every stored column, even with nulls.

        Returns the merged table with each row's ``action``: inserted, updated, unchanged or kept.
        """
        valid_records = parsed_lines.filter(col("ipatent").isNotNull()).select(
            "line_no", *schemas.PATENT_FIELDS
        )
        return upsert(
            self.patents,
            last_per_key(valid_records, ["ipatent"], "line_no").drop("line_no"),
            ["ipatent"],
        )

    def merge_citations(self, parsed_lines: DataFrame) -> DataFrame:
        """Insert the delivered citation pairs that are not already in the table.

        Returns the merged table with each row's ``action`` (inserted, resent or kept) and the
        ``first_line_no`` on which the pair was delivered.
        """
        merge_keys = list(schemas.CITATION_FIELDS)
        incoming = (
            parsed_lines.dropna(subset=merge_keys)
            .groupBy(*merge_keys)
            .agg(F.min("line_no").alias("first_line_no"))
        )
        merged = upsert(self.citations, incoming, merge_keys).replace(
            "unchanged", "resent", "action"
        )
        return merged.select(*merge_keys, "action", "first_line_no")

    def refresh_counts(self) -> DataFrame:
        """Update the counts to reflect the latest patents and citations, and return them.

        The counts table tracks the source versions it reflects, so a refresh is idempotent, is safe to
        interrupt, and can cover any number of deliveries.
        """
        processed_versions = self.counts.manifest().progress
        latest_versions = {
            "patents": self.patents.manifest().version,
            "citations": self.citations.manifest().version,
        }
        if not processed_versions:
            records = _get_domestic_records(
                self.patents.read(latest_versions["patents"])
            )
            self.counts.replace(
                locality.count_pairings(
                    self.citations.read(latest_versions["citations"]), records
                ),
                latest_versions,
            )
        elif processed_versions != latest_versions:
            updated = locality.add_counts(
                self.counts.read().union(
                    self._count_changes(processed_versions, latest_versions)
                )
            )
            self.counts.replace(updated.filter("total > 0"), latest_versions)
        return self.counts.read()

    def _count_changes(
        self, old_versions: dict[str, int], new_versions: dict[str, int]
    ) -> DataFrame:
        """Compute the deltas that make the counts for ``old_versions`` equal a full recount of ``new_versions``.

        Only two kinds of citation are joined: newly added ones, and existing ones involving a patent whose
        domestic state has changed. One join covers both versions: each citation is weighted by its new
        contribution minus its previous one.
        """
        comparison = _compare_patent_versions(
            self.patents.read(old_versions["patents"]),
            self.patents.read(new_versions["patents"]),
        )
        records, metrics = materialize_and_measure(
            comparison, n_moved=count_if(expr(_IS_STATE_CHANGED))
        )
        changed = self.citations.updates_between(
            old_versions["citations"], new_versions["citations"]
        ).withColumn("is_old", lit(False))
        if metrics["n_moved"]:
            affected = _get_citations_for_patents(
                self.citations.read(old_versions["citations"]),
                _find_patents_with_changed_state(records),
            )
            changed = changed.unionByName(affected.withColumn("is_old", lit(True)))

        delta_expr = "citing_new_copies * cited_new_copies - if(is_old, citing_old_copies * cited_old_copies, 0)"
        return locality.count_pairings(changed, records, weight=delta_expr)


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full-outer-join two versions of the counts on state, filling in zeros where a state is missing."""
    before = before.toDF("state", "total_before", "same_before")
    after = after.toDF("state", "total_after", "same_after")
    return before.join(after, "state", "full").fillna(0)


def _overwrite_table(table: StoredTable, df: DataFrame) -> None:
    if table.manifest().version:
        raise FileExistsError(f"the table already exists: {table.path}")
    table.replace(df)


def _get_domestic_records(patents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the domestic patent records. The stored counts treat an empty state as null."""
    return locality.count_domestic_records(
        patents.withColumn("postate", graph.state()), *aggregates
    )


def _compare_patent_versions(
    old_patents: DataFrame, new_patents: DataFrame
) -> DataFrame:
    """Count the domestic records in two patent table versions, as ``ipatent, postate, old_copies, new_copies``."""
    combined = old_patents.withColumn("version", lit("old")).unionByName(
        new_patents.withColumn("version", lit("new"))
    )
    copy_counts = (
        count_if(col("version") == version).alias(f"{version}_copies")
        for version in ("old", "new")
    )
    return _get_domestic_records(combined, *copy_counts).drop("copies")


def _find_patents_with_changed_state(comparison: DataFrame) -> DataFrame:
    """Return the IDs of patents whose domestic record changed state, was added or was removed."""
    return graph.nodes(comparison.filter(_IS_STATE_CHANGED))


def _get_citations_for_patents(
    citations: DataFrame, patent_ids: DataFrame
) -> DataFrame:
    """Materialize the citations with either endpoint in the distinct ``patent_ids``, checking both in one pass."""
    flagged_ids = materialize(patent_ids.withColumn("listed", lit(True)))
    with limit_partition_size(citations):
        joined = graph.join_endpoints(
            citations, flagged_ids, citing="left", cited="left"
        )
        return materialize(
            joined.filter("citing_listed OR cited_listed").select(*citations.columns)
        )
