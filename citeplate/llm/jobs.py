"""Jobs that apply the corpus operators to Parquet tables and write the result to a new Parquet table.

``documents`` requires ``doc_id, text``; its other columns are passed through. ``labels`` requires ``doc_id`` and
the label column, and ``benchmark`` requires ``item_id, text``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citeplate.llm import (
    decontamination,
    licenses,
    lines,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    substrings,
    tokens,
    toxicity,
    web_archives,
)
from citeplate.llm.shingles import SimilarityConfig
from citeplate.sources.filesystem import fail_if_exists
from citeplate.sources.sinks import write_table


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    label: str = "quality",
) -> None:
    """Keep the documents that pass the fixed quality thresholds and the boosted-tree classifier."""
    labels_df = spark.read.parquet(labels)
    _run_operator(
        spark,
        documents,
        output,
        lambda df: quality_rules.fit(df, labels_df, label).filter(df),
    )


def score_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    label: str = "quality",
) -> None:
    """Add each document's probability of being high quality, as predicted by a factorization machine."""
    labels_df = spark.read.parquet(labels)
    _run_operator(
        spark,
        documents,
        output,
        lambda df: quality_classifier.fit(df, labels_df, label).score(df),
    )


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str, label: str = "toxic"
) -> None:
    """Add each document's toxicity score and the lexicon matches that contributed to it."""
    labels_df = spark.read.parquet(labels)
    _run_operator(
        spark,
        documents,
        output,
        lambda df: toxicity.fit(df, labels_df, label).score(df),
    )


def scan_licenses(spark: SparkSession, documents: str, output: str) -> None:
    """Add the licenses mentioned in each document and their locations."""
    _run_operator(spark, documents, output, licenses.scan_licenses)


def dedup_lines(
    spark: SparkSession, documents: str, output: str, min_block_chars: int = 40
) -> None:
    """Remove blocks of lines that also appear in an earlier document."""
    _run_operator(
        spark,
        documents,
        output,
        lambda df: lines.remove_duplicate_blocks(df, min_block_chars),
    )


def dedup_passages(
    spark: SparkSession, documents: str, output: str, window: int = 50
) -> None:
    """Remove every span of ``window`` words that occurs more than once."""
    _run_operator(
        spark,
        documents,
        output,
        lambda df: substrings.remove_duplicate_spans(df, window),
    )


def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    n_words: int = 5,
    min_percent: int = 80,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    config = SimilarityConfig(n_words, min_percent)
    _run_operator(
        spark,
        documents,
        output,
        lambda df: near_duplicates.drop_near_duplicates(df, config),
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop the documents that overlap a benchmark item."""
    benchmark_df = spark.read.parquet(benchmark)
    _run_operator(
        spark,
        documents,
        output,
        lambda df: decontamination.decontaminate(df, benchmark_df),
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int = 1,
    capacity: int = 2048,
) -> None:
    """Tokenize with a ``tokenizers`` JSON file and write the padded training sequences."""
    pack_args = (
        tokens.read_tokenizer_json(tokenizer, folder="."),
        end_id,
        packing.PackingConfig(capacity),
    )
    _run_operator(
        spark,
        documents,
        output,
        lambda df: packing.assemble_sequences(packing.pack(df, *pack_args), capacity),
    )


def convert_arc(
    spark: SparkSession, folder: str, output: str, min_revisit_bytes: int = 0
) -> None:
    """Convert a folder of ARC files to WARC files in ``archives`` and write per-file counts to ``report``."""
    fail_if_exists(spark, output)
    write_table(
        web_archives.convert_arc(
            spark, folder, f"{output}/archives", min_revisit_bytes
        ),
        f"{output}/report",
    )


JOBS = (
    filter_quality,
    score_quality,
    score_toxicity,
    scan_licenses,
    dedup_lines,
    dedup_passages,
    dedup_documents,
    decontaminate,
    pack,
    convert_arc,
)


def _run_operator(
    spark: SparkSession,
    documents: str,
    output: str,
    operator: Callable[[DataFrame], DataFrame],
) -> None:
    fail_if_exists(spark, output)
    operator(spark.read.parquet(documents)).write.parquet(output)
