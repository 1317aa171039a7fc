"""Batch lookups against the indexes.

Hot keys are requested often and have long lists. To limit join fan-out, requests are deduplicated before
being joined to lists, and lists are aggregated before being joined to individual requests.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    format_string,
    greatest,
    lit,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)

from citeplate.functions.times import to_micros, micros_between
from citeplate.operators.bags import collect_sorted, page_of
from citeplate.operators.joins import lookup_join, lookup_with_defaults
from citeplate.operators.ordering import Preceding, with_preceding_aggregates
from citeplate.plates.indexes import (
    INDEXES,
    ITEM_KEY,
    LIST_KEY,
    is_keyed_by_plate,
    build_postings,
)
from citeplate.workspace import materialize

# Maximum number of items per JSON response fragment.
FRAGMENT_SIZE = 10_000
# Bin size for the range join, so a short slice of a long list is only compared with the pages it overlaps.
SLICE_PAGE_SIZE = 256

SLICE_KEY = [*LIST_KEY, "start_pos", "end_pos"]


def filter_requested_items(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the items whose list key appears in ``requests``."""
    return lookup_join(
        items, requests.select(*LIST_KEY).distinct(), LIST_KEY, "left_semi"
    )


def look_up(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the full list and ``n_requests`` for each distinct lookup.

    An unknown key or index produces one row with null ``list_pos``, ``entry`` and ``confidence``.
    """
    request_counts = requests.groupBy(*LIST_KEY).agg(count("*").alias("n_requests"))
    matched = materialize(
        lookup_join(
            lists.select(*LIST_KEY, "list_pos", "entry", "confidence"),
            request_counts,
            LIST_KEY,
        )
    )
    unmatched = request_counts.join(
        matched.filter("list_pos = 0"), LIST_KEY, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def build_response_fragments(lookup_results: DataFrame) -> DataFrame:
    """Serialize ``look_up`` results as JSON, returning ``index_name, index_key, fragment_no, is_last, fragment``.

    Each lookup against a known index gets one response containing the key and its full list (null for an
    unknown key). Responses are split into fragments, to be concatenated in order, so no row holds a long list.
    """
    pos = zeroifnull("list_pos")
    item_fragment_no = page_of(pos, FRAGMENT_SIZE)
    # Replicate each fragment's first item into the previous fragment to signal that another fragment follows.
    fragment_nos = array_distinct(
        array(item_fragment_no, page_of(greatest(pos - 1, lit(0)), FRAGMENT_SIZE))
    )
    is_in_fragment = col("fragment_no") == item_fragment_no
    plate_json = to_json(struct(col("entry").alias("plate"), "confidence"))
    item_json = when(is_keyed_by_plate(), _to_json("entry")).otherwise(plate_json)
    fragments = (
        lookup_results.filter(
            col("index_name").isin(*(index.name for index in INDEXES))
        )
        .withColumn("fragment_no", explode(fragment_nos))
        .groupBy(*LIST_KEY, "fragment_no")
        .agg(
            bool_and(is_in_fragment).alias("is_last"),
            (count("list_pos") > 0).alias("is_known"),
            array_join(
                collect_sorted(when(is_in_fragment, item_json), "list_pos"), ","
            ).alias("items"),
        )
    )
    header = format_string(
        '{"%s":%s,"%s',
        _member("key_member"),
        _to_json("index_key"),
        _member("list_member"),
    )
    prefix = when(col("fragment_no") == 0, concat(header, lit('":['))).otherwise(",")
    list_fragment = concat(prefix, "items", when(col("is_last"), "]}").otherwise(""))
    fragment = when(col("is_known"), list_fragment).otherwise(
        concat(header, lit('":null}'))
    )
    return fragments.select(
        *LIST_KEY, "fragment_no", "is_last", fragment.alias("fragment")
    )


def get_slices(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the list items between ``start_pos`` and ``end_pos`` for each distinct lookup.

    Bounds are zero-based and inclusive; negative values count from the end. They default to the full
    list and may be out of range. Reversed bounds and unknown keys produce no rows. ``lists`` is read twice.
    """
    items = filter_requested_items(lists, requests)
    return _join_items_in_range(_resolve_slice_bounds(items, requests), items).select(
        *SLICE_KEY, "list_pos", "entry", "confidence"
    )


def get_slices_with_key_status(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Like ``get_slices``, but also return the key's ``indexed`` flag and ``n_requests``.

    An empty slice produces one row with null ``list_pos``, ``entry`` and ``confidence``.
    """
    items = materialize(filter_requested_items(lists, requests))
    bounds = materialize(_resolve_slice_bounds(items, requests))
    results = _join_items_in_range(bounds, items).unionByName(
        bounds.filter("first_pos > last_pos"), True
    )
    return results.select(
        *SLICE_KEY, "indexed", "list_pos", "entry", "confidence", "n_requests"
    )


def check_keys_indexed(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``request_id, indexed`` for each request. ``items`` may be postings, items or lists."""
    keys = items.select(*LIST_KEY, lit(True).alias("indexed")).distinct()
    results = lookup_with_defaults(
        requests.select("request_id", *LIST_KEY), keys, LIST_KEY, indexed=False
    )
    return results.select("request_id", "indexed")


def count_items_as_of_request(sightings: DataFrame, requests: DataFrame) -> DataFrame:
    """Count list items as of each request's time, returning ``request_id, n_then, n_later, last_added_at``.

    An item's timestamp is the earliest upload that added it to the list; uploads without a timestamp are ignored.
    Requests and additions are unioned into one sorted timeline per list to avoid a many-to-many join.
    """
    postings = build_postings(
        sightings.filter(col("uploaded_at").isNotNull()), "uploaded_at"
    )
    items = postings.groupBy(*ITEM_KEY).agg(F.min("uploaded_at").alias("at"))
    additions = filter_requested_items(
        materialize(items.groupBy(*LIST_KEY, "at").agg(count("*").alias("n_added"))),
        requests,
    )
    lengths = additions.groupBy(*LIST_KEY).agg(F.sum("n_added").alias("length"))
    request_events = requests.select(
        *LIST_KEY, col("requested_at").alias("at"), "request_id"
    )

    # Additions have a null request_id, so they sort before requests with the same timestamp.
    timeline = with_preceding_aggregates(
        additions.unionByName(
            lookup_with_defaults(request_events, lengths, LIST_KEY, length=0),
            allowMissingColumns=True,
        ),
        LIST_KEY,
        ["at", "request_id"],
        n_then=Preceding.sum("n_added"),
        last_added_at=Preceding.max(when(col("n_added") > 0, col("at"))),
    )
    results = timeline.filter(col("request_id").isNotNull())
    return results.selectExpr(
        "request_id", "n_then", "length - n_then AS n_later", "last_added_at"
    )


def get_plate_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id, requested_at, plate`` for requests keyed by plate."""
    return requests.filter(is_keyed_by_plate()).select(
        "request_id", "requested_at", col("index_key").alias("plate")
    )


def find_next_sightings(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Find the next photo of each request's plate, returning ``request_id, plate, seq, digest, uploaded_at``.

    ``events`` has ``plate, at`` plus either a ``request_id`` or a photo's ``seq, digest``. The photo
    must be strictly later than the request, by at most ``max_delay``; ties are broken by lowest ``seq``.
    """
    photo = when(
        col("seq").isNotNull(), struct(col("at").alias("uploaded_at"), "seq", "digest")
    )
    latest_first = [desc("at"), asc_nulls_first("seq"), "request_id"]
    timeline = with_preceding_aggregates(
        events, ["plate"], latest_first, photo=Preceding.min(photo)
    )
    is_within_max_delay = micros_between("at", "photo.uploaded_at") <= to_micros(
        max_delay
    )
    matched = timeline.filter(col("request_id").isNotNull() & is_within_max_delay)
    return matched.select(
        "request_id", "plate", "photo.seq", "photo.digest", "photo.uploaded_at"
    )


def _resolve_slice_bounds(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``n_requests``, ``indexed`` and the absolute bounds ``first_pos, last_pos`` per distinct lookup."""
    request_counts = (
        requests.fillna({"start_pos": 0, "end_pos": -1})
        .groupBy(*SLICE_KEY)
        .agg(count("*").alias("n_requests"))
    )
    lengths = items.groupBy(*LIST_KEY).agg(count("*").alias("length"))
    return lookup_with_defaults(request_counts, lengths, LIST_KEY, length=0).selectExpr(
        *request_counts.columns,
        "length > 0 AS indexed",
        "greatest(if(start_pos < 0, start_pos + length, start_pos), 0) AS first_pos",
        "least(if(end_pos < 0, end_pos + length, end_pos), length - 1) AS last_pos",
    )


def _join_items_in_range(bounds: DataFrame, items: DataFrame) -> DataFrame:
    pages = sequence(
        page_of("first_pos", SLICE_PAGE_SIZE), page_of("last_pos", SLICE_PAGE_SIZE)
    )
    return (
        bounds.filter("first_pos <= last_pos")
        .withColumn("page_no", explode(pages))
        .join(
            items.withColumn("page_no", page_of("list_pos", SLICE_PAGE_SIZE)),
            [*LIST_KEY, "page_no"],
        )
        .filter("list_pos BETWEEN first_pos AND last_pos")
    )


def _member(attr_name: str) -> Column:
    """Return the JSON field name (``key_member`` or ``list_member``) for the row's index."""
    return coalesce(
        *(
            when(col("index_name") == index.name, getattr(index, attr_name))
            for index in INDEXES
        )
    )


def _to_json(text: str) -> Column:
    return to_json(col(text).cast("variant"))
