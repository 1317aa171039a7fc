"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and the
benchmark. All stages except the last preserve the input columns. Every stage returns an empty DataFrame for
empty input, and handles null ids, duplicate ids and extra columns as described in ``citeplate.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from citeplate.llm import decontamination, lines, near_duplicates, plans
from citeplate.llm.corpus import WHITE_SPACE, load, quoted, store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    return plans.fit_quality_rules(spark, sf_dir).filter(docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document, and drop documents left blank as a result.

    Documents whose text was already null or empty are kept unchanged.
    """
    dedup_cols = [
        name for name in docs.columns if name in ("doc_id", "text", "n_chars")
    ]
    # Nest the other columns in a struct so that the operator's count columns can't overwrite them.
    passthrough = struct(*map(quoted, docs.drop(*dedup_cols).columns)).alias("rest")
    deduped_docs = lines.remove_duplicate_blocks(docs.select(*dedup_cols, passthrough))
    filtered_docs = deduped_docs.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return filtered_docs.select(*dedup_cols, "rest.*").select(
        *map(quoted, docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Documents with no words are all kept."""
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position and token ids.

    A document with no words yields only the end-of-text token.
    """
    return plans.compute_piece_checksums(plans.pack_for_training(docs), "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_copied_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
