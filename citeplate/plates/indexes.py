"""The four indexes over sightings.

Each maps a key to a list of distinct items, newest first. Items are deduplicated by keeping their first
occurrence. Lists are stored as one row per item, so even a hot key with a third of all photos needs no
special handling. All indexes share the columns ``index_name, index_key, entry, confidence``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from citeplate.operators.dedupe import min_pair_per_key
from citeplate.operators.joins import Salting, lookup_join
from citeplate.operators.ordering import with_row_number
from citeplate.sources.sinks import write_table


@dataclass(frozen=True)
class Index:
    """An index that maps each value of the sighting column ``key`` to a list of ``entry`` values.

    ``key_member`` and ``list_member`` are the corresponding field names in a JSON response.
    """

    name: str
    key: str
    entry: str
    key_member: str
    list_member: str

    @property
    def lists_plates(self) -> bool:
        """Whether the entries are plates, in which case each item also includes a confidence."""
        return self.entry == "plate"


PLATES_BY_DIGEST = Index("plates_by_digest", "digest", "plate", "md5", "licenses")
PLATES_BY_NAME = Index("plates_by_name", "filename", "plate", "filename", "licenses")
DIGESTS_BY_PLATE = Index("digests_by_plate", "plate", "digest", "license", "digests")
NAMES_BY_PLATE = Index("names_by_plate", "plate", "filename", "license", "filenames")
INDEXES = (PLATES_BY_DIGEST, PLATES_BY_NAME, DIGESTS_BY_PLATE, NAMES_BY_PLATE)

LIST_KEY = ["index_name", "index_key"]
ITEM_KEY = [*LIST_KEY, "entry", "confidence"]
# ITEM_KEY reordered for sorting, which is fastest with a high-cardinality leading column.
ITEM_SORT_KEY = ["index_key", "entry", "index_name", "confidence"]
ITEMS_SCHEMA = "index_name string, index_key string, entry string, confidence double, seq bigint, pos int"
LISTS_SCHEMA = "index_name string, index_key string, list_pos int, entry string, confidence double, first_seq bigint"


def is_keyed_by_plate(index_name_col: str = "index_name") -> Column:
    return col(index_name_col).isin(
        *(index.name for index in INDEXES if index.key == "plate")
    )


def build_postings(
    sightings: DataFrame, *passthrough_cols: str, indexes: Sequence[Index] = INDEXES
) -> DataFrame:
    """Return one row per sighting and index, with the index item and ``passthrough_cols``."""
    item_structs = ", ".join(
        f"struct('{index.name}' AS index_name, {index.key} AS index_key, {index.entry} AS entry, "
        f"{'confidence' if index.lists_plates else 'double(NULL)'} AS confidence)"
        for index in indexes
    )
    return sightings.selectExpr(f"inline(array({item_structs}))", *passthrough_cols)


def first_appearances(items: DataFrame) -> DataFrame:
    """Deduplicate items, keeping the lowest ``seq, pos``. Item tables can be merged this way in any order."""
    return min_pair_per_key(items, ITEM_KEY, "seq", "pos")


def index_items(sightings: DataFrame, indexes: Sequence[Index] = INDEXES) -> DataFrame:
    """Return the distinct index items as ``ITEMS_SCHEMA`` rows."""
    return first_appearances(build_postings(sightings, "seq", "pos", indexes=indexes))


def assign_list_positions(items: DataFrame, **subsets: Column) -> DataFrame:
    """Number each list's items from 0, newest first, and return ``LISTS_SCHEMA`` rows.

    Each condition in ``subsets`` adds a column with the item's position among the matching items, or null
    if the item does not match.
    """
    numbered = with_row_number(
        items, LIST_KEY, [desc("seq"), desc("pos")], "list_pos", **subsets
    )
    list_pos, *subset_positions = (
        f"int({name}) AS {name}" for name in ["list_pos", *subsets]
    )
    return numbered.selectExpr(
        *LIST_KEY,
        list_pos,
        "entry",
        "confidence",
        "seq AS first_seq",
        *subset_positions,
    )


def build_lists(sightings: DataFrame, indexes: Sequence[Index] = INDEXES) -> DataFrame:
    """Build the indexes as ``LISTS_SCHEMA`` rows in a single pass over the sightings."""
    return assign_list_positions(index_items(sightings, indexes))


def mark_expired(items: DataFrame, expired_seqs: DataFrame) -> DataFrame:
    """Add ``is_expired``: whether an item's first ``seq`` is in ``expired_seqs``, which must have no duplicates."""
    # Skip hot key detection: each seq only has the items of a single report.
    flagged = lookup_join(
        items,
        expired_seqs.withColumn("is_expired", lit(True)),
        "seq",
        "left",
        Salting(["seq"]),
    )
    return flagged.select(*items.columns, "is_expired").fillna({"is_expired": False})


def get_renewed_items(
    flagged_items: DataFrame, retained_sightings: DataFrame
) -> DataFrame:
    """Return each expired item's first occurrence in ``retained_sightings``, if any, as ``ITEMS_SCHEMA`` rows."""
    # Wrap confidence in a struct to make the join null-safe on that column.
    confidence_key = struct("confidence")
    expired = (
        flagged_items.filter("is_expired")
        .select(*ITEM_KEY)
        .withColumn("confidence", confidence_key)
    )
    postings = build_postings(retained_sightings, "seq", "pos").withColumn(
        "confidence", confidence_key
    )
    matched = lookup_join(postings, expired, ITEM_SORT_KEY, "left_semi")
    return first_appearances(
        matched.withColumn("confidence", col("confidence.confidence"))
    )


def apply_expiry(flagged_items: DataFrame, renewed_items: DataFrame) -> DataFrame:
    """Return the ``ITEMS_SCHEMA`` rows that would exist if the expired scans had never been indexed."""
    return renewed_items.unionByName(
        flagged_items.filter("NOT is_expired").drop("is_expired")
    )


def compute_position_changes(
    flagged_items: DataFrame, renewed_items: DataFrame
) -> DataFrame:
    """Return each of ``flagged_items`` with its ``old_pos`` and its ``new_pos`` after expiry (null if removed).

    A single sort computes both positions. Renewed items appear in it twice, at their old and new positions.
    """
    renewals = renewed_items.withColumns(
        {"is_expired": lit(False), "is_renewal": lit(True)}
    )
    occurrences = flagged_items.withColumn("is_renewal", lit(False)).unionByName(
        renewals
    )
    numbered = assign_list_positions(
        occurrences, old_pos=~col("is_renewal"), new_pos=~col("is_expired")
    )
    item_window = Window.partitionBy(*ITEM_SORT_KEY)
    changes = numbered.withColumn("new_pos", F.max("new_pos").over(item_window)).filter(
        "old_pos IS NOT NULL"
    )
    return changes.select(*LIST_KEY, "old_pos", "entry", "confidence", "new_pos")


def write_lists(lists: DataFrame, path: str) -> DataFrame:
    """Write one partition per index under ``path``, sorted by key so that lookups can skip row groups."""
    return write_table(
        lists.sortWithinPartitions(*LIST_KEY, "list_pos"),
        path,
        partition_by=["index_name"],
    )


def select_index(lists: DataFrame, index: Index) -> DataFrame:
    """Select a single index with its own column names, such as ``plate, list_pos, digest``."""
    columns = [
        col("index_key").alias(index.key),
        "list_pos",
        col("entry").alias(index.entry),
    ]
    if index.lists_plates:
        columns.append("confidence")
    return lists.filter(col("index_name") == index.name).select(*columns)


def find_name_conflicts(scans: DataFrame) -> DataFrame:
    """Find filenames with multiple photos and photos with multiple filenames, which make filename lookups ambiguous."""
    stacked = scans.selectExpr(
        "stack(2, 'shared_name', filename, digest, 'renamed_photo', digest, filename) AS (kind, conflict_key, variant)",
        "seq",
    )
    variants = stacked.groupBy("kind", "conflict_key", "variant").agg(
        count("*").alias("n_scans"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return (
        variants.groupBy("kind", "conflict_key")
        .agg(
            count("*").alias("n_variants"),
            F.sum("n_scans").alias("n_scans"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .filter("n_variants > 1")
    )
