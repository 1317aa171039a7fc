"""Jobs that analyze, sample, stage and audit the citation graph.

Jobs with a ``from_text`` option read typed Parquet tables by default, or the supplier's comma-separated
files when it is set. Quotes in those files are treated as literal characters.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citeplate import schemas
from citeplate.citations import audit, locality, samples, staging
from citeplate.jobs import quarantine, upkeep
from citeplate.operators.sampling import DEFAULT_FRACTION, DEFAULT_SEED, in_hash_sample
from citeplate.sources.filesystem import fail_if_exists
from citeplate.sources.sinks import (
    print_rows,
    write_csv,
    write_delimited,
    write_key_value,
    write_table,
    write_concurrently,
)
from citeplate.sources.tables import read_table
from citeplate.sources.text import (
    read_csv,
    read_delimited,
    read_lines,
    read_numbered_lines,
)
from citeplate.workspace import checkpoint


def same_state_percent(
    spark: SparkSession,
    patents: str,
    citations: str,
    output: str,
    from_text: bool = False,
) -> DataFrame:
    """Count total and same-state citations between domestic patents, grouped by cited state.

    Prints (state,total,same) for every state and writes state,pct lines to ``percent``.
    """
    fail_if_exists(spark, output)
    input_dfs = _read_graph(spark, patents, citations, from_text)
    return _report_metrics(
        locality.same_state_percent(*input_dfs, has_variants=from_text), output
    )


def same_state_fraction(
    spark: SparkSession,
    citations: str,
    patents: str,
    output: str,
    by: str = "cited",
    strict: bool = False,
) -> DataFrame:
    """Compute each state's fraction of same-state citations from the supplier's text files.

    Patent numbers are compared as strings, the last line for each number is used, and quotes in states are
    preserved. Writes state<TAB>fraction lines to ``fraction``, sorted by state in byte order. Patent lines
    too short to contain a state are written to ``rejected``, or raise an error in strict mode.
    """
    fail_if_exists(spark, output)
    citations_df = locality.split_citation_lines(read_lines(spark, citations))
    state_lines_df = locality.parse_state_lines(read_numbered_lines(spark, patents))
    short_lines_df = state_lines_df.filter(col("state").isNull())
    rejected_df = short_lines_df.select(
        "file_name", "line", lit("short line").alias("reason")
    )
    if strict:
        quarantine.raise_if_rejected(rejected_df)

    counts_df = locality.same_state_fraction(
        locality.get_latest_states(state_lines_df), citations_df, by
    )
    fractions_df = counts_df.select("state", col("fraction").cast("float"))
    fractions_df = quarantine.run_with_quarantine(
        lambda: checkpoint(fractions_df), rejected_df, output
    )
    write_key_value(fractions_df, f"{output}/fraction")
    return fractions_df


def sample_patents(
    spark: SparkSession,
    patents: str,
    output: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = None,
    from_text: bool = False,
) -> DataFrame:
    """Write a random sample of the patent records to ``patents`` as CSV."""
    fail_if_exists(spark, output)
    sample_df = samples.sample_patents(
        _read_input(spark, patents, schemas.PATENT_FIELDS, from_text),
        fraction,
        seed,
        "random",
    )
    write_csv(sample_df, f"{output}/patents")
    return sample_df


def sample_citation_graph(
    spark: SparkSession,
    patents: str,
    citations: str,
    patents_output: str,
    citations_output: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    method: str = "hash",
    once: bool = False,
    from_text: bool = False,
) -> DataFrame:
    """Write a sample of patents, and all citations to or from them, as comma-separated text.

    A citation with both endpoints in the sample is written twice, unless ``once`` is set. Returns the
    citations along with the endpoint that matched.
    """
    fail_if_exists(spark, patents_output, citations_output)
    patents_df, citations_df = _read_graph(spark, patents, citations, from_text)
    sample_df = samples.sample_patents(patents_df, fraction, seed, method)
    prefilter = (
        partial(in_hash_sample, fraction=fraction, seed=seed)
        if method == "hash"
        else None
    )
    matched_citations_df = samples.get_citations_for_sample(
        citations_df, sample_df, once, prefilter
    )
    write_concurrently(
        spark,
        lambda: write_csv(sample_df, patents_output),
        lambda: write_delimited(
            matched_citations_df.select(*schemas.CITATION_FIELDS), citations_output
        ),
    )
    return matched_citations_df


def sampled_same_state_percent(
    spark: SparkSession,
    patents: str,
    citations: str,
    sample_folder: str,
    output: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    from_text: bool = False,
) -> DataFrame:
    """Write a deterministic sample of the graph, read it back and report its same-state percentage.

    Citations with both endpoints in the sample are stored twice, so the counts are doubled.
    """
    fail_if_exists(spark, sample_folder, output)
    sample_patents_path = f"{sample_folder}/patents"
    sample_citations_path = f"{sample_folder}/citations"
    sample_citation_graph(
        spark,
        patents,
        citations,
        sample_patents_path,
        sample_citations_path,
        fraction,
        seed,
        from_text=from_text,
    )
    sample_df = read_csv(spark, sample_patents_path, schemas.PATENTS_SCHEMA)
    matched_citations_df = _read_input(
        spark, sample_citations_path, schemas.CITATION_FIELDS, from_text=True
    )
    return _report_metrics(
        locality.same_state_percent(
            sample_df, matched_citations_df, has_variants=from_text
        ),
        output,
    )


def stage_citation_states(
    spark: SparkSession, patents: str, citations: str, staging_folder: str
) -> DataFrame:
    """Stage every citation with both patents' states as text lines, and return the staged data.

    The new version atomically replaces the previous one, so readers never see a partial write.
    If another application wrote the previous version, its directory is logged in a warning.
    """
    staging_area = staging.StagingArea(spark, staging_folder)
    staging_area.replace(*_read_graph(spark, patents, citations))
    upkeep.drop_history(staging_area.table)
    return staging_area.read()


def audit_citation_graph(
    spark: SparkSession, patents: str, citations: str, output: str
) -> DataFrame:
    """Count data quality failures in both tables, and write the invalid rows to ``citations`` and ``patents``."""
    fail_if_exists(spark, output)
    patents_df, citations_df = _read_graph(spark, patents, citations)
    invalid_dfs = write_concurrently(
        spark,
        lambda: write_table(
            audit.find_invalid_citations(patents_df, citations_df),
            f"{output}/citations",
        ),
        lambda: write_table(
            audit.find_invalid_patents(patents_df), f"{output}/patents"
        ),
    )
    return audit.summarize_check_failures(*invalid_dfs)


def _report_metrics(metrics_df: DataFrame, output: str) -> DataFrame:
    metrics_df = checkpoint(metrics_df.orderBy("state"))
    print_rows(metrics_df.select("state", "total", "same"))
    write_delimited(metrics_df.select("state", "pct"), f"{output}/percent")
    return metrics_df


def _read_graph(
    spark: SparkSession, patents: str, citations: str, from_text: bool = False
) -> tuple[DataFrame, DataFrame]:
    return (
        _read_input(spark, patents, schemas.PATENT_FIELDS, from_text),
        _read_input(spark, citations, schemas.CITATION_FIELDS, from_text),
    )


def _read_input(
    spark: SparkSession, path: str, fields: dict[str, str], from_text: bool
) -> DataFrame:
    if from_text:
        return read_delimited(spark, path, fields, keep_quotes=True)
    return read_table(spark, path, schemas.to_ddl(fields))
