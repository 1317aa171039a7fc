"""Citation locality: the share of a state's citations that stay within that state.

The two metrics intentionally differ. The *percentage* only considers citations between two
domestic patents. The *fraction* divides by all of a state's citations, so foreign and unknown
patents at the other endpoint lower it. Both count duplicate citations and self-citations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    max_by,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from citeplate.citations import graph
from citeplate.functions import ColumnOrName
from citeplate.functions.ratios import percentage, share
from citeplate.functions.text import null_if_empty, split_fields, split_key_value, strip
from citeplate.operators.bags import collect_sorted
from citeplate.operators.joins import lookup_join
from citeplate.operators.sizing import materialize_if_large
from citeplate.schemas import PATENT_FIELDS
from citeplate.workspace import materialize

STATE_COUNTS_SCHEMA = "state string, total bigint, same bigint"
STATE_FIELD_INDEX = list(PATENT_FIELDS).index("postate")
# The number of citing/cited record pairs for a citation, including duplicate records.
PAIR_COUNT_EXPR = "citing_copies * cited_copies"


def count_matches(
    df: DataFrame, is_match: Column, *group_cols: ColumnOrName
) -> DataFrame:
    """Return each group's row count (``total``), matching row count (``same``) and match percentage (``pct``)."""
    return with_percentage(
        df.groupBy(*group_cols).agg(
            count("*").alias("total"), count_if(is_match).alias("same")
        )
    )


def with_percentage(counts: DataFrame) -> DataFrame:
    return counts.withColumn("pct", percentage("same", "total"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum ``state, total, same`` rows by state."""
    return counts.groupBy("state").agg(
        F.sum("total").alias("total"), F.sum("same").alias("same")
    )


def count_domestic_records(patents: DataFrame, *aggregates: Column) -> DataFrame:
    """Count domestic patent records by ID and state, as ``ipatent, postate, copies`` plus any extra ``aggregates``."""
    domestic = patents.filter(graph.is_domestic() & col("ipatent").isNotNull())
    return domestic.groupBy("ipatent", "postate").agg(
        count("*").alias("copies"), *aggregates
    )


def count_pairings(
    citations: DataFrame, records: DataFrame, weight: str = PAIR_COUNT_EXPR
) -> DataFrame:
    """Return ``state, total, same`` by cited state, for citations between records from ``count_domestic_records``.

    A citation counts once for every combination of its two patents' records. Duplicates are applied as
    weights to avoid join fan-out on heavily duplicated records. ``weight`` is a SQL expression over a citation
    and the ``citing_*`` and ``cited_*`` columns of its records. It may be negative to represent a delta.
    """
    return _aggregate_weighted_pairs(
        graph.join_endpoints(citations, records), expr(weight)
    )


def count_pairings_of_variants(citations: DataFrame, records: DataFrame) -> DataFrame:
    """Compute ``count_pairings`` for records in which one patent ID may have many different states.

    Patent IDs with identical records form an equivalence class, and only its hash goes through the joins.
    Class records, at most one per state, are joined after the citations are aggregated per pair of classes.
    """
    variants = records.groupBy("ipatent").agg(
        collect_sorted(struct("postate", "copies")).alias("variants")
    )
    hashed_variants = materialize(
        variants.withColumn("class", unhex(md5(to_json("variants"))))
    )
    joined = graph.join_endpoints(citations, hashed_variants.select("ipatent", "class"))
    class_pair_counts = (
        joined.groupBy("citing_class", "cited_class")
        .count()
        .toDF("citing", "cited", "count")
    )

    class_records = hashed_variants.select(
        col("class").alias("ipatent"), inline("variants")
    ).distinct()
    with_cited = class_pair_counts.join(
        graph.prefix_node_columns(class_records, "cited"), "cited"
    )
    with_endpoints = with_cited.join(
        graph.prefix_node_columns(class_records, "citing"), "citing"
    )
    return _aggregate_weighted_pairs(with_endpoints, expr(f"count * {PAIR_COUNT_EXPR}"))


def same_state_percent(
    patents: DataFrame, citations: DataFrame, has_variants: bool = False
) -> DataFrame:
    """Count domestic and same-state citations per cited state, as ``state, total, same, pct``.

    A cited patent with a null state is excluded, while a citing one counts in the total. States are
    compared exactly, and the empty string counts as a state. Set ``has_variants`` if records with the same
    patent ID can differ, as in a delivery; this changes the query plan but not the result.
    """
    count_fn = count_pairings_of_variants if has_variants else count_pairings
    return with_percentage(count_fn(citations, count_domestic_records(patents)))


def same_state_fraction(
    states: DataFrame, citations: DataFrame, by: str = "cited"
) -> DataFrame:
    """Compute the same-state share of all of a state's citations, as ``state, total, same, fraction``.

    ``states`` has one ``ipatent, state`` row per patent with a state. ``by`` is the endpoint to group by:
    ``cited`` for the citations that a state receives, ``citing`` for those it makes.
    """
    if by not in ("cited", "citing"):
        raise ValueError(f"a citation has a 'cited' and a 'citing' end, not {by!r}")
    joined = graph.join_endpoints(
        citations, states, **{"citing": "left", "cited": "left", by: "inner"}
    )
    counts = count_matches(
        joined, graph.is_same("state"), col(f"{by}_state").alias("state")
    )
    return counts.select(
        "state", "total", "same", share("same", "total").alias("fraction")
    )


def parse_state_lines(patent_lines: DataFrame) -> DataFrame:
    """Add ``ipatent`` and ``state`` string columns to numbered patent lines, and drop each file's header.

    Values are trimmed but quotes are preserved. The state is null if a line has too few fields.
    """
    headers = (
        patent_lines.groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
        .select("line_no")
    )
    fields = split_fields("line")
    return lookup_join(
        patent_lines, materialize_if_large(headers), "line_no", "left_anti"
    ).withColumns(
        {
            "ipatent": strip(get(fields, 0)),
            "state": strip(get(fields, STATE_FIELD_INDEX)),
        }
    )


def get_latest_states(state_lines: DataFrame) -> DataFrame:
    """Return ``ipatent, state`` from the last complete line per patent ID, omitting IDs where that state is empty."""
    complete_line_no = when(col("state").isNotNull(), col("line_no"))
    latest = state_lines.groupBy("ipatent").agg(
        null_if_empty(max_by("state", complete_line_no)).alias("state")
    )
    return latest.filter(col("state").isNotNull())


def split_citation_lines(citation_lines: DataFrame) -> DataFrame:
    """Split each line on its first comma into untrimmed ``citing, cited`` strings."""
    citing, cited = split_key_value("line")
    return citation_lines.select(citing.alias("citing"), cited.alias("cited"))


def _aggregate_weighted_pairs(pairs: DataFrame, weight: Column) -> DataFrame:
    counts = pairs.groupBy(col("cited_postate").alias("state")).agg(
        F.sum(when(col("cited_postate").isNotNull(), weight)).alias("total"),
        F.sum(when(graph.is_same("postate"), weight).otherwise(0)).alias("same"),
    )
    # A filter on the state would be pushed down into one of the two joins, preventing reuse of their shared lookup.
    return counts.filter("total IS NOT NULL")
