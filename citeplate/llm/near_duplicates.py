"""Near-duplicate document detection using bottom-k MinHash sketches.

Based on Broder, "On the resemblance and containment of documents" (1997). All shingles are hashed with
a single hash function, and a document's sketch is its k smallest hashes.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Apply prefix filtering. Near duplicates share many sketch values, so they share one of the rarest few
   in each sketch. Only those are indexed, which keeps boilerplate out of the inverted index.
3. Prune documents with too many unique shingles to reach the threshold. Merge posting lists with the
   same pivot, their most representative member, into a neighbourhood.
4. Compare each neighbourhood in one task: filter pairs by the sketch of their union, then verify them on
   the full sets. A task emits only the edges that connect previously separate components.
5. Split oversized neighbourhoods into overlapping tiles, which connects a duplicate group of any size in
   linear time. Members still outside the largest component are then compared with all others, tile by
   tile. As a result, no posting list is truncated and no edge between components is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citeplate.llm.corpus import (
    filter_by_ids,
    get_texts_with_id,
    deduplicate_by_id,
    store,
    materialize_and_count,
    with_struct_fields,
)
from citeplate.llm.shingles import SimilarityConfig
from citeplate.operators.components import connected_components
from citeplate.operators.joins import lookup_join, lookup_with_defaults
from citeplate.operators.sizing import get_shuffle_partitions

# Target tile size. A tile holds fewer documents if their total shingle count would exceed the shingle target.
DOCUMENTS_PER_TILE = 400
SHINGLES_PER_TILE = 400_000


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id in the connected component, and only that document is ``kept``.
    The similarity threshold is inclusive. A text that is null or has no words has no shingles or matches,
    so it is kept. Rows are deduplicated by id. A row with a null id is kept, with a null component.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
    sketches = _compute_sketches(texts, similarity)
    grouped = sketches.select("doc_id", "n_shingles").join(
        _find_duplicates(texts, sketches, similarity), "doc_id", "left"
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``find_near_duplicate_groups`` keeps."""
    deduplicated = deduplicate_by_id(documents)
    texts = get_texts_with_id(deduplicated)
    return filter_by_ids(
        deduplicated,
        _find_duplicates(texts, _compute_sketches(texts, similarity), similarity),
        "left_anti",
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return store(with_struct_fields(texts, similarity.sketch(col("text"))).drop("text"))


def _find_duplicates(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, component_id`` for all documents except the one with the smallest id in each component."""
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    by_fingerprint = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
    )
    duplicate_fingerprints = store(
        by_fingerprint.filter("n_copies > 1").drop("n_copies")
    )
    with_first_id = lookup_join(
        eligible.select("doc_id", "fingerprint"), duplicate_fingerprints, "fingerprint"
    )
    copies = store(
        with_first_id.filter("doc_id != first_id").select("doc_id", "first_id")
    )

    components = _find_components(
        texts, filter_by_ids(eligible, copies, "left_anti"), similarity
    )
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labelled = store(
        lookup_join(components, component_ids, "component").selectExpr(
            "node AS first_id", "component_id"
        )
    )
    labelled_copies = lookup_join(copies, labelled, "first_id", "left").select(
        "doc_id", coalesce("component_id", "first_id")
    )
    return (
        labelled.filter("first_id != component_id")
        .toDF("doc_id", "component_id")
        .union(labelled_copies)
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for the representatives with at least one near-duplicate match."""
    indexed = store(_select_index_values(sketches, similarity))
    candidates = store(filter_by_ids(texts, indexed, "left_semi"))
    members = store(_build_candidate_neighbourhoods(indexed, candidates, similarity))
    tile_counts = members.groupBy("pivot_id").agg(ceil(F.sum("load")).alias("n_tiles"))
    oversized, n_oversized = materialize_and_count(tile_counts.filter("n_tiles > 1"))

    with_tile_counts = lookup_with_defaults(members, oversized, "pivot_id", n_tiles=1)
    components = connected_components(
        _links(_assign_overlapping_tiles(with_tile_counts), candidates, similarity)
    )
    if not n_oversized:
        return components
    cross_tiles = _assign_cross_component_tiles(
        lookup_join(members, oversized, "pivot_id", "left_semi"), components
    )
    new_edges, n_new_edges = materialize_and_count(
        _links(cross_tiles, candidates, similarity)
    )
    return (
        connected_components(components.union(new_edges)) if n_new_edges else components
    )


def _select_index_values(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, n_shingles, values`` with the sketch values to index, omitting documents that have none.

    Two sketches that share m values still share one after dropping the m - 1 most frequent from each.
    Values unique to one sketch are not indexed, so documents with fewer than m shared values are pruned here.
    """
    exploded = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    shared_values = store(
        exploded.groupBy("value")
        .agg(count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    rarest_first = sort_array(collect_list(struct("n_holders", "value")))[
        "value"
    ].alias("values")
    by_document = (
        lookup_join(exploded, shared_values, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first)
    )
    min_overlap = floor((col("n_shingles") * similarity.min_percent + 99) / 100)
    prefix_length = (
        F.size("values")
        - least(min_overlap, lit(similarity.min_shared_values)).cast("int")
        + 1
    )
    return by_document.filter(prefix_length > 0).withColumn(
        "values", F.slice("values", 1, prefix_length)
    )


def _build_candidate_neighbourhoods(
    indexed: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``pivot_id, doc_id, load`` for the members that may have a match in one of the pivot's posting lists.

    Shingles unique to one candidate put an upper bound on its overlap with others. The pivot is the member with
    the fewest unique shingles, usually the original of edited copies. ``load`` is the fraction of a tile a member uses.
    """
    shingles = candidates.select(
        "doc_id", explode(similarity.hashes(col("text"))).alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_holders")
    )
    unique_counts = (
        doc_frequencies.filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_own"))
    )
    size = col("n_shingles")
    n_shared = col("n_shingles") - col("n_own")
    with_unique_counts = indexed.join(unique_counts, "doc_id", "left").fillna(
        {"n_own": 0}
    )
    eligible = store(
        with_unique_counts.filter(similarity.is_reached(n_shared, size, n_shared))
    )

    postings = eligible.withColumn("value", explode("values")).drop("values")
    pivot = F.min(struct("n_own", "doc_id"))["doc_id"].alias("pivot_id")
    posting_stats = postings.groupBy("value").agg(
        pivot, F.min(size).alias("smallest"), count("*").alias("n_members")
    )
    may_match = similarity.is_reached(n_shared, size, greatest("smallest", n_shared))
    members = lookup_join(
        postings, store(posting_stats.filter("n_members > 1")), "value"
    ).filter(may_match)
    load = least(
        greatest(size / SHINGLES_PER_TILE, lit(1 / DOCUMENTS_PER_TILE)), lit(1.0)
    )
    return members.select("pivot_id", "doc_id", load.alias("load")).distinct()


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each member into up to two of its neighbourhood's ``n_tiles`` tiles, and replicate the pivot to all."""
    buckets = array_distinct(
        array(*(pmod(xxhash64("doc_id", lit(salt)), "n_tiles") for salt in range(2)))
    )
    tile_numbers = when(
        col("doc_id") == col("pivot_id"), sequence(lit(0), col("n_tiles") - 1)
    ).otherwise(buckets)
    return members.withColumn("number", explode(tile_numbers)).selectExpr(
        "xxhash64(pivot_id, number) AS tile",
        "doc_id",
        "doc_id AS component",
        "true AS is_probe",
        "true AS is_target",
    )


def _assign_cross_component_tiles(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign tiles that compare members outside a neighbourhood's largest component with all its other members.

    Members are hashed into buckets, with the outer buckets (those outside the largest component) numbered first.
    Each tile pairs an outer bucket with itself or a later bucket.
    """
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = store(labelled.withColumn("component", coalesce("component", "doc_id")))
    component_loads = labelled.groupBy("pivot_id", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_counts = component_loads.groupBy("pivot_id").agg(
        max_by("component", "load").alias("main"),
        ceil(F.sum("load") - F.max("load")).alias("n_outer"),
        ceil(F.max("load")).alias("n_inner"),
    )
    bucket_sql = "if(component = main, n_outer + pmod(xxhash64(doc_id), n_inner), pmod(xxhash64(doc_id), n_outer))"
    bucketed = lookup_join(
        labelled, store(bucket_counts.filter("n_outer > 0")), "pivot_id"
    ).withColumn("part", expr(bucket_sql))
    paired_buckets = expr("sequence(0, n_outer + if(component = main, 0, n_inner) - 1)")
    return bucketed.withColumn("partner", explode(paired_buckets)).selectExpr(
        "xxhash64(pivot_id, least(part, partner), greatest(part, partner)) AS tile",
        "doc_id",
        "component",
        "part <= partner AS is_probe",
        "part >= partner AS is_target",
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # The comparisons are CPU-bound, so fix the partition count to stop AQE from coalescing by data size.
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    tile_texts = (
        tiles.join(candidates, "doc_id")
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return tile_texts.mapInArrow(similarity.links, "doc_id bigint, other_id bigint")
