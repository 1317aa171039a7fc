"""Applying a delivery of records to a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from citeplate.sources.stored import StoredTable
from citeplate.workspace import materialize, materialize_and_measure


def classify_changes(
    stored: DataFrame, delivered: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``action`` to the delivered records: ``inserted``, ``updated`` or ``unchanged``.

    Both sides have one row per key. Records are compared in all the stored columns, and null equals null.
    """
    columns = stored.columns
    # The semi join lets a small delivery be broadcast over the stored table, which then isn't shuffled.
    touched = stored.join(delivered, list(key), "left_semi").select(
        *key, struct(*columns).alias("_stored")
    )
    before = col("_stored")
    action = (
        when(before.isNull(), "inserted")
        .when(before == struct(*columns), "unchanged")
        .otherwise("updated")
    )
    return (
        delivered.join(touched, list(key), "left")
        .withColumn("action", action)
        .drop("_stored")
    )


def upsert(table: StoredTable, delivered: DataFrame, key: Sequence[str]) -> DataFrame:
    """Store the delivered records that are new or different, so a repeated delivery changes nothing.

    Returns the whole table afterwards, with the ``action`` of ``classify_delivery`` or else ``kept``.
    Extra columns of ``delivered`` are returned but not stored.
    """
    before = table.read()
    is_change = col("action") != "unchanged"
    classified = classify_changes(before, materialize(delivered), key)
    outcome, found = materialize_and_measure(classified, n_changes=count_if(is_change))
    if found["n_changes"]:
        table.merge(outcome.filter(is_change).select(*before.columns))
    kept = before.join(outcome, list(key), "left_anti").withColumn(
        "action", lit("kept")
    )
    return outcome.unionByName(kept, allowMissingColumns=True)
