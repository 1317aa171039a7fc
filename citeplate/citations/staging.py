"""Stage citations with their citing and cited states as text files for downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, regexp_replace, split

from citeplate import schemas
from citeplate.citations import graph
from citeplate.functions.text import join_fields, null_if_empty, split_fields
from citeplate.sources.stored import StoredTable
from citeplate.sources.tables import read_table

STAGED_FIELDS = {
    "citing": "bigint",
    "citing_state": "string",
    "cited": "bigint",
    "cited_state": "string",
}


def with_states(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Add the citing and cited states to every citation; null if the patent is unmatched or has no state."""
    joined = graph.join_endpoints(
        citations, graph.get_nodes_with_state(patents), citing="left", cited="left"
    )
    return joined.select(*STAGED_FIELDS)


class StagingArea:
    """A folder with one comma-separated line per citation, overwritten atomically on each run.

    Fields are not quoted, so a line can't be parsed back if a state contains a comma or a line break.
    Those rows are also stored in a side table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = StoredTable(
            spark, folder, "line string", file_format="text", history=0
        )

    def replace(self, patents: DataFrame, citations: DataFrame) -> None:
        enriched = with_states(patents, citations)
        ambiguous = enriched.filter(
            _contains_delimiter("citing_state") | _contains_delimiter("cited_state")
        )
        if patents.filter(_contains_delimiter("postate")).isEmpty():
            ambiguous = enriched.limit(0)
        self.table.replace(enriched.select(_format_line()), ambiguous=ambiguous)

    def read(self) -> DataFrame:
        """Read the staged rows and add their serialized form as ``staged_line``."""
        [folder] = self.table.folders()
        lines = self._spark.read.text(folder).toDF("line")
        ambiguous = read_table(
            self._spark, f"{folder}/_ambiguous/*.parquet", schemas.to_ddl(STAGED_FIELDS)
        )
        if not ambiguous.isEmpty():
            serialized = regexp_replace(_format_line(), r"\r\z", "")
            lines = lines.exceptAll(
                ambiguous.select(explode(split(serialized, r"\r\n|\r|\n")))
            )
        typed_columns = (
            null_if_empty(get("fields", index)).try_cast(data_type).alias(name)
            for index, (name, data_type) in enumerate(STAGED_FIELDS.items())
        )
        parsed = lines.select(split_fields("line").alias("fields")).select(
            *typed_columns
        )
        return parsed.union(ambiguous).withColumn("staged_line", _format_line())


def _format_line() -> Column:
    return join_fields(list(STAGED_FIELDS)).alias("line")


def _contains_delimiter(col_name: str) -> Column:
    return col(col_name).rlike(r"[,\r\n]")
