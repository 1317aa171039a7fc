"""Helpers for the patent and citation tables that all citation graph plans read."""

from pyspark.sql import DataFrame, SparkSession

from citeplate.sources.tables import load, table_path


def load_graph_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "patents"), load(spark, data_dir, "citations")


def get_graph_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "patents"), table_path(data_dir, "citations")
