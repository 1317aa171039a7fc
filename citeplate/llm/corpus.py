"""Corpus table schemas and DataFrame helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline_outer,
    length,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from citeplate.operators.joins import lookup_join
from citeplate.operators.sizing import MAX_BROADCAST_ROWS
from citeplate.session import session_settings
from citeplate.sources.tables import read_table, table_path
from citeplate.workspace import materialize_and_measure

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
# Character class ranges for scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF"
    r"\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}"
)

MATERIALIZATION_CONF = {
    # Shuffle files for a materialized table can be as large as the corpus and are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and Python each hold several off-heap copies of a batch, and Python processes small chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


def load(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_folder``."""
    return read_table(spark, table_path(data_folder, name), TABLE_SCHEMAS[name])


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory, so it is computed only once."""
    return materialize_and_count(df)[0]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_and_aggregate(df, count("*"))


def materialize_and_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, object]:
    """Materialize ``df`` and return it with the value of ``agg_expr`` over all rows."""
    with session_settings(df.sparkSession, MATERIALIZATION_CONF):
        materialized_df, metrics = materialize_and_measure(df, value=agg_expr)
    return materialized_df, metrics["value"]


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the lexicographically greatest text. All rows with a null ID are kept.

    Only the ID column is scanned to find duplicates, and only duplicate rows are aggregated.
    """
    counts_df = docs_df.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids_df, n_duplicate_ids = materialize_and_count(
        counts_df.filter("count > 1").select("doc_id")
    )
    if not n_duplicate_ids:
        return docs_df
    keyed_df = docs_df.select("doc_id", struct("*").alias("row"))
    max_text_row = max_by("row", struct("row.text")).alias("row")
    deduped_df = (
        lookup_join(keyed_df, duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return (
        lookup_join(keyed_df, duplicate_ids_df, "doc_id", "left_anti")
        .union(deduped_df)
        .select("row.*")
    )


def get_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` for documents with a non-null ID."""
    return docs_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Return the documents whose ``doc_id`` is (``left_semi``) or isn't (``left_anti``) in ``ids_df``.

    The IDs are counted, and broadcast if there are at most ``MAX_BROADCAST_ROWS``, to avoid shuffling the text.
    """
    materialized_ids_df, n_ids = materialize_and_count(ids_df.select("doc_id"))
    hinted_ids_df = materialized_ids_df.hint(
        "broadcast" if n_ids <= MAX_BROADCAST_ROWS else "merge"
    )
    return docs_df.join(hinted_ids_df, "doc_id", how).select(
        *map(quoted, docs_df.columns)
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents, adding a binary ``label`` from ``label_col`` in ``labels_df``.

    Sampling uses a hash of the ID, so it is deterministic across runs. Null labels are skipped,
    and conflicting labels for a document resolve to 1.
    """
    labelled_df = labels_df.select(
        "doc_id", (col(label_col).cast("int") != 0).cast("int").alias("label")
    ).dropna()
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    # Downsample to about twice the limit first, so the final sort stays small regardless of the label count.
    candidates_df = labelled_df.filter(
        sample_key < 2 * max_examples / max(labelled_df.count(), 1)
    )
    sample_df = (
        candidates_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return deduplicate_by_id(docs_df.drop("label")).join(
        broadcast(store(sample_df)), "doc_id"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter references one of its fields.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *map(quoted, df.drop(*field_names).columns), inline_outer(array(struct_col))
    )


def apply_text_edits(
    docs_df: DataFrame, edits_df: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Left join documents to ``doc_id, edit`` rows and add the fields of the struct ``edit_fn(text, edit)``.

    Documents with no match in ``edits_df`` get a null edit. The ``n_chars`` column is recomputed if present.
    """
    edit_col = "edit"
    while edit_col in map(str.lower, docs_df.columns):
        edit_col = f"_{edit_col}"
    # Use a sort-merge join: edits scale with the corpus, and their arrays compress so well that file size
    # is not a reliable indicator of whether a broadcast is safe.
    joined_df = docs_df.join(
        edits_df.toDF("doc_id", edit_col).hint("merge"), "doc_id", "left"
    )
    edited_df = with_struct_fields(joined_df, edit_fn(col("text"), col(edit_col))).drop(
        edit_col
    )
    if "n_chars" in docs_df.columns:
        edited_df = edited_df.withColumn("n_chars", length("text").cast("bigint"))
    order = {
        column.lower(): position for position, column in enumerate(docs_df.columns)
    }
    return edited_df.select(
        *map(
            quoted,
            sorted(
                edited_df.columns,
                key=lambda column: order.get(column.lower(), len(order)),
            ),
        )
    )


def quoted(name: str) -> Column:
    """Return a column reference with ``name`` escaped, so dots and backticks are treated literally."""
    return col("`{}`".format(name.replace("`", "``")))
