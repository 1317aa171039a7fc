"""Deduplicate blocks of lines across documents by pairwise alignment, keeping the earlier occurrence.

1. Documents that share a line may overlap. Each document is paired with the earliest document containing
   each of its lines, so the number of candidate pairs is linear in the number of lines, not quadratic.
   A whole-document hash counts as one extra line, so an exact duplicate is always paired with its original.
2. Each pair is aligned with patience diff on line hashes. Pairs are grouped by the longer document, which is
   indexed once per bundle (a group of shorter documents), so a pair's cost depends on its shorter side.
3. An unaligned line is retried against the earliest document in which it is also unaligned, then against all
   earlier documents containing it: all at once for a rare line, in growing subsets for a frequent one until it
   aligns. The duplicate lines are therefore the same as if each document were aligned with every earlier one.
4. A block of consecutive duplicate lines is removed from the later document unless the match could be
   coincidental, meaning the block is short and has no multi-word line with a high document frequency.

Joins and alignment use only hashes. The text is read again only to remove the lines.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from citeplate.functions import let
from citeplate.llm import patience
from citeplate.llm.corpus import (
    UNSPACED_SCRIPT_RANGES,
    filter_by_ids,
    get_texts_with_id,
    deduplicate_by_id,
    store,
    materialize_and_aggregate,
    apply_text_edits,
)
from citeplate.operators.joins import lookup_join

PADDING = " \t\v\f\r"

# Target total line count of the shorter documents in a bundle. The longer document's line count is used if larger.
LINES_PER_BUNDLE = 50_000
# Per-pass growth factor for the cumulative number of source documents a frequent line is checked against.
GROWTH_PER_PASS = 8

_SEVERAL_WORDS = rf"[\pL\pN][^\pL\pN\h]*+\h[^\pL\pN]*+[\pL\pN]|(?:[{UNSPACED_SCRIPT_RANGES}&&\pL]\pM*+){{4}}"

_ALIGNED = pa.schema(
    {"doc_id": pa.int64(), "partner_id": pa.int64(), "ranks": pa.list_(pa.int32())}
)


def find_duplicate_blocks(
    documents: DataFrame,
    min_block_chars: int = 40,
    max_rare_holders: int = 500,
    min_phrase_docs: int = 5,
) -> DataFrame:
    """Return ``doc_id, start, end, source_id`` for each duplicate block to remove.

    ``start`` and ``end`` are line numbers, and ``source_id`` is the earliest document (smallest ``doc_id``)
    containing any of the block's lines. Lines are trimmed before comparison, and blank lines are ignored and do
    not split a block. A block qualifies if it has at least ``min_block_chars`` characters, or a multi-word line
    found in at least ``min_phrase_docs`` documents, so a one-word heading or a lone bracket is kept. Lines repeated
    only within one document are also kept, as are moved lines that align with no earlier document. A line is rare
    if it appears in at most ``max_rare_holders`` documents; this affects how the work is split, not the result.
    """
    return _compute_duplicate_blocks(
        get_texts_with_id(deduplicate_by_id(documents)),
        min_block_chars,
        max_rare_holders,
        min_phrase_docs,
    )


def remove_duplicate_blocks(
    documents: DataFrame,
    min_block_chars: int = 40,
    max_rare_holders: int = 500,
    min_phrase_docs: int = 5,
) -> DataFrame:
    """Remove the blocks found by ``find_duplicate_blocks``, adding ``n_lines`` (original) and ``n_removed_lines``.

    Null text stays null, with 0 lines. Among identical texts long enough to form a block, all but the one with
    the smallest ID become blank. Rows are deduplicated by ID, and rows without an ID are unchanged.
    Existing columns with the added names are overwritten, and empty input produces empty output.
    """
    deduplicated = deduplicate_by_id(documents)
    blocks = _compute_duplicate_blocks(
        get_texts_with_id(deduplicated),
        min_block_chars,
        max_rare_holders,
        min_phrase_docs,
    )
    numbers = flatten(collect_list(sequence("start", col("end") - 1)))
    return apply_text_edits(
        deduplicated,
        store(blocks.groupBy("doc_id").agg(numbers.alias("lines"))),
        _remove_lines,
    )


def _compute_duplicate_blocks(
    texts: DataFrame, min_block_chars: int, max_rare_holders: int, min_phrase_docs: int
) -> DataFrame:
    fingerprints = store(
        texts.select(
            "doc_id", _line_fingerprints(col("text"), min_block_chars).alias("lines")
        )
    )
    repeated_lines = store(_find_repeated_lines(fingerprints))
    unaligned = _find_unaligned_lines(repeated_lines, fingerprints, max_rare_holders)
    duplicate_lines = repeated_lines.where("rank < n_lines").join(
        unaligned, ["doc_id", "rank"], "left_anti"
    )

    run_id = col("rank") - row_number().over(
        Window.partitionBy("doc_id").orderBy("rank")
    )
    return (
        duplicate_lines.withColumn("run", run_id)
        .groupBy("doc_id", "run")
        .agg(
            F.min("line.number").alias("start"),
            (F.max("line.number") + 1).alias("end"),
            F.min("source_id").alias("source_id"),
            F.sum("line.n_chars").alias("n_chars"),
            bool_or(
                col("line.is_phrase") & (col("n_holders") >= min_phrase_docs)
            ).alias("is_widespread"),
        )
        .where((col("n_chars") >= min_block_chars) | col("is_widespread"))
        .drop("run", "n_chars", "is_widespread")
    )


def _line_fingerprints(text: Column, min_block_chars: int) -> Column:
    """Return ``number, n_chars, is_phrase, hash`` for each non-blank line. A line's rank is its index in this array.

    A phrase is a multi-word line that is too short to qualify as a block on length alone.
    """

    def build_fingerprint(line: Column, line_number: Column) -> Column:
        n_chars = length(line)
        is_phrase = ((n_chars < min_block_chars) & line.rlike(_SEVERAL_WORDS)).alias(
            "is_phrase"
        )
        return struct(
            line_number.alias("number"),
            n_chars.alias("n_chars"),
            is_phrase,
            xxhash64(line).alias("hash"),
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(PADDING)))
    return F.filter(
        transform(trimmed, build_fingerprint), lambda line: line["n_chars"] > 0
    )


def _find_repeated_lines(fingerprints: DataFrame) -> DataFrame:
    """Return ``doc_id, n_lines, rank, line, hash, n_holders`` for lines that also appear in an earlier document.

    ``n_holders`` is the document frequency. ``source_id, source_lines`` give the earliest document's ID and
    line count. The whole-document hash is treated as an extra line with rank ``n_lines`` and a null ``line``.
    """
    hashes = array_append("lines.hash", xxhash64("lines.hash"))
    hashed_docs = fingerprints.withColumns(
        {"n_lines": array_size("lines"), "hashes": hashes}
    ).where("n_lines > 0")
    hash_stats = (
        hashed_docs.withColumn("hash", explode(array_distinct("hashes")))
        .groupBy("hash")
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by("n_lines", "doc_id").alias("source_lines"),
            count("*").alias("n_holders"),
        )
    )
    shared_hashes = store(hash_stats.where("n_holders > 1"))

    exploded = hashed_docs.select("*", posexplode("hashes").alias("rank", "hash"))
    lines = exploded.select(
        "doc_id", "n_lines", "rank", "hash", get("lines", "rank").alias("line")
    )
    return lookup_join(lines, shared_hashes, "hash").where("doc_id > source_id")


def _find_unaligned_lines(
    repeated_lines: DataFrame, fingerprints: DataFrame, max_rare_holders: int
) -> DataFrame:
    """Return the ``repeated_lines`` that do not align with any earlier document containing them."""
    unaligned, max_doc_freq = _drop_aligned_lines(
        repeated_lines.where("rank < n_lines"), repeated_lines, fingerprints
    )
    if max_doc_freq:
        unaligned, max_doc_freq = _drop_aligned_lines(
            unaligned,
            _join_earlier_sources(unaligned, _get_first_source_documents(unaligned)),
            fingerprints,
        )
    if not max_doc_freq:
        return unaligned

    # Assign sources to passes by hash. In ID order, a run of non-aligning sources would delay every line after it.
    sources = store(
        _get_source_documents(unaligned, fingerprints).withColumn(
            "turn", pmod(xxhash64("source_id", "hash"), "n_holders")
        )
    )
    start, end = 0, max(max_rare_holders, 1)
    while start < max_doc_freq:
        candidates = _join_earlier_sources(
            unaligned, sources.where(col("turn").between(start, end - 1))
        )
        unaligned, max_doc_freq = _drop_aligned_lines(
            unaligned, candidates, fingerprints
        )
        start, end = end, end * GROWTH_PER_PASS
    return unaligned


def _drop_aligned_lines(
    lines: DataFrame, candidates: DataFrame, fingerprints: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ``lines`` not aligned by any pair in ``candidates``, and their maximum document frequency."""
    aligned = _find_aligned_lines(
        store(_build_alignment_pairs(candidates)), fingerprints
    )
    unaligned = lines.join(aligned.hint("merge"), ["doc_id", "rank"], "left_anti")
    return materialize_and_aggregate(unaligned, coalesce(F.max("n_holders"), lit(0)))


def _get_first_source_documents(lines: DataFrame) -> DataFrame:
    """Return ``hash, source_id, source_lines`` for the earliest document per hash within ``lines``."""
    first_source_aggs = F.min("doc_id").alias("source_id"), min_by(
        "n_lines", "doc_id"
    ).alias("source_lines")
    return store(lines.groupBy("hash").agg(*first_source_aggs))


def _get_source_documents(lines: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return ``hash, source_id, source_lines, n_holders`` for every document containing one of ``lines``."""
    source_hashes = fingerprints.selectExpr(
        "doc_id AS source_id",
        "size(lines.hash) AS source_lines",
        "explode(array_distinct(lines.hash)) AS hash",
    )
    return lookup_join(
        source_hashes, store(lines.select("hash", "n_holders").distinct()), "hash"
    )


def _join_earlier_sources(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``lines`` to earlier ``sources`` on hash, returning ``doc_id, n_lines, source_id, source_lines``."""
    doc_hashes = lines.select("hash", "doc_id", "n_lines").distinct()
    source_hashes = sources.select("hash", "source_id", "source_lines")
    return (
        lookup_join(doc_hashes, source_hashes, "hash", profile=lines)
        .where("doc_id > source_id")
        .drop("hash")
    )


def _build_alignment_pairs(candidates: DataFrame) -> DataFrame:
    """Return ``longer_id, shorter_id, load`` for each pair to align. ``load`` is its fraction of bundle capacity."""
    return candidates.selectExpr(
        "if(n_lines > source_lines, doc_id, source_id) AS longer_id",
        "if(n_lines > source_lines, source_id, doc_id) AS shorter_id",
        f"least(n_lines, source_lines) / greatest(n_lines, source_lines, {LINES_PER_BUNDLE}) AS load",
    ).distinct()


def _find_aligned_lines(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return ``doc_id, rank`` for the lines that align with the earlier document of a pair."""
    paired_ids = pairs.select(
        explode(array("longer_id", "shorter_id")).alias("doc_id")
    ).distinct()
    hashes = filter_by_ids(
        fingerprints.select("doc_id", "lines.hash"), paired_ids, "left_semi"
    )
    bundle_counts = store(
        pairs.groupBy("longer_id").agg(ceil(F.sum("load")).alias("n_bundles"))
    )
    longer_docs = bundle_counts.join(hashes.toDF("longer_id", "hashes"), "longer_id")
    longer_docs = longer_docs.selectExpr(
        "longer_id", "hashes", "explode(sequence(0, n_bundles - 1)) AS bundle"
    )

    salted_pairs = lookup_join(pairs, bundle_counts, "longer_id").withColumn(
        "bundle", pmod(xxhash64("shorter_id"), "n_bundles")
    )
    shorter_docs = lookup_join(
        salted_pairs, hashes.toDF("shorter_id", "hashes"), "shorter_id", profile=pairs
    )
    partners = collect_list(struct("shorter_id", "hashes")).alias("partners")
    bundles = (
        shorter_docs.groupBy("longer_id", "bundle")
        .agg(partners)
        .join(longer_docs.hint("merge"), ["longer_id", "bundle"])
    )

    aligned = bundles.mapInArrow(
        _align_pair_groups, from_arrow_schema(_ALIGNED)
    ).withColumn("rank", explode("ranks"))
    return aligned.select("doc_id", "rank").distinct()


def _align_pair_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bundles = zip(
            batch["longer_id"].to_pylist(), batch["hashes"], batch["partners"]
        )
        if rows := [row for bundle in bundles for row in _align_pair_group(*bundle)]:
            yield pa.record_batch(list(zip(*rows)), schema=_ALIGNED)


def _align_pair_group(
    longer_id: int, hashes: pa.ListScalar, partners: pa.ListScalar
) -> Iterator[tuple]:
    """Yield one ``_ALIGNED`` row per pair: the later ID, the earlier ID, and the later document's aligned ranks."""
    index = patience.SequenceIndex(np.asarray(hashes.values).tolist())
    for partner in partners:
        shorter_id, shorter_hashes = (
            partner["shorter_id"].as_py(),
            np.asarray(partner["hashes"].values).tolist(),
        )
        ranks, excerpt = index.excerpt_for(shorter_hashes)
        if shorter_id > longer_id:
            yield shorter_id, longer_id, [
                rank for rank, _ in patience.align(shorter_hashes, excerpt)
            ]
        else:
            yield longer_id, shorter_id, [
                ranks[position]
                for position, _ in patience.align(excerpt, shorter_hashes)
            ]


def _remove_lines(text: Column, numbers: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), array_size(lines) - 1), numbers
        )
        retained_text = array_join(
            transform(retained_numbers, lambda line_number: lines[line_number]), "\n"
        )
        return struct(
            when(numbers.isNull(), text).otherwise(retained_text).alias("text"),
            zeroifnull(array_size(lines)).cast("bigint").alias("n_lines"),
            zeroifnull(array_size(numbers)).cast("bigint").alias("n_removed_lines"),
        )

    return let(split(text, "\n"), build_result)
