"""Exact substring deduplication across a corpus using relative Lempel-Ziv parsing.

The reference is the whole corpus. Parsing every document against every reference block would take quadratic
time, so the corpus is partitioned by content, such that only one block can contain a given match:

1. A window's anchor is its minimizer (smallest word n-gram hash), so identical windows have the same
   anchor. Consecutive windows usually share an anchor and are grouped into a segment.
2. A segment whose anchor is unique contains only literals. Other segments are shuffled to their anchor's block,
   which is indexed and parsed (``lempel_ziv``). Factors at least one window long are duplicate spans.
3. An anchor too frequent for one block is salted across several. Each salted block emits its distinct windows,
   which are matched across blocks by text, so the result is exact regardless of skew.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from citeplate.llm.corpus import (
    get_texts_with_id,
    deduplicate_by_id,
    store,
    apply_text_edits,
)
from citeplate.llm.lempel_ziv import ReferenceBlock
from citeplate.llm.words import (
    Words,
    chunk_batches,
    chunk_batches_by_key,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    make_text_udf,
)
from citeplate.operators.joins import lookup_join

# Anchor length as a fraction of the window. Shorter anchors match by chance; longer ones produce more segments.
ANCHOR_SHARE = 0.3
# Maximum anchor occurrences per segment. Bounds segment size in repetitive text, where the same anchor recurs.
MAX_ANCHORS = 128
# Target block size. An anchor whose segments exceed this many words is salted across multiple blocks.
WORDS_PER_BLOCK = 100_000

_FOUND = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "window": pa.string(),
        "is_repeated": pa.bool_(),
    }
)
_WORD_AND_GAP = re.compile(rb"\S+\s*")


def find_duplicate_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return ``doc_id, start, end`` spans that cover exactly the word windows occurring more than once.

    All occurrences are reported, including the first and repeats within a document. Words are compared without
    normalization, ignoring the whitespace between them. Spans may overlap.
    """
    return _compute_duplicate_spans(
        get_texts_with_id(deduplicate_by_id(documents)), window
    )


def remove_duplicate_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``n_words`` (before removal) and ``n_removed``.

    Spans are defined by ``find_duplicate_spans``. Each word is removed with its trailing whitespace.
    Null texts and texts shorter than a window are unchanged; any other text duplicated under another ID
    loses all its words. Rows are deduplicated by ID first, so repeated IDs don't count as duplicate text.
    Rows with a null ID are unchanged. Existing output columns are overwritten, and empty input gives empty output.
    """
    deduplicated = deduplicate_by_id(documents)
    spans = _compute_duplicate_spans(get_texts_with_id(deduplicated), window)
    spans_by_doc = store(
        spans.groupBy("doc_id").agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return apply_text_edits(
        deduplicated,
        spans_by_doc,
        make_text_udf(
            _remove_spans, "text: string, n_words: bigint, n_removed: bigint"
        ),
    )


def _compute_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window must have at least one word")
    shared_segments = store(_find_shared_segments(texts, window))
    candidate_docs = texts.join(shared_segments.hint("merge"), "doc_id")
    segments = candidate_docs.mapInArrow(
        _extract_segment_texts, "block bigint, doc_id bigint, start int, text string"
    )
    blocks = segments.repartition("block").sortWithinPartitions("block")
    parsed_spans = store(
        blocks.mapInArrow(
            partial(_parse_blocks, window=window), from_arrow_schema(_FOUND)
        )
    )

    candidate_windows = parsed_spans.where("window IS NOT NULL")
    cross_block_windows = store(
        candidate_windows.groupBy("window").count().where("count > 1").select("window")
    )
    cross_block_spans = lookup_join(
        candidate_windows.where("NOT is_repeated"),
        cross_block_windows,
        "window",
        "left_semi",
    )
    return (
        parsed_spans.where("window IS NULL")
        .unionByName(cross_block_spans)
        .select("doc_id", "start", "end")
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, segments``, listing ``block, start, n_words`` for each segment whose anchor occurs more than once.

    An odd block ID indicates that the anchor is salted across multiple blocks.
    """
    split_segments = partial(_split_into_segments, window=window)
    segments = store(
        texts.mapInArrow(
            split_segments,
            "anchor bigint, doc_id bigint, start int, n_words int, n_anchors int",
        )
    )
    n_blocks = ceil(F.sum("n_words") / WORDS_PER_BLOCK).alias("n_blocks")
    anchor_counts = segments.groupBy("anchor").agg(
        n_blocks, F.sum("n_anchors").alias("n_anchors")
    )
    repeated_anchors = store(anchor_counts.where("n_anchors > 1").drop("n_anchors"))
    salt = pmod(xxhash64("doc_id", "start"), "n_blocks")
    block_id = shiftleft(xxhash64("anchor", salt), 1) + (col("n_blocks") > 1).cast(
        "int"
    )
    segment_struct = struct(block_id.alias("block"), "start", "n_words")
    return (
        lookup_join(segments, repeated_anchors, "anchor")
        .groupBy("doc_id")
        .agg(collect_list(segment_struct).alias("segments"))
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows with the same anchor into segments, and count each segment's anchor occurrences.

    Identical windows have their anchors at the same relative offset, so they always count as separate occurrences.
    """
    anchor_words = max(1, round(ANCHOR_SHARE * window))
    for batch in chunk_batches(batches):
        words = Words.of(batch["text"])
        window_starts = np.flatnonzero(words.remaining() >= window)
        if not len(window_starts):
            continue
        hashes = span_hashes(
            words.hashes(), np.arange(len(words.codes) - anchor_words + 1), anchor_words
        )
        anchor_positions = _sliding_argmin(hashes, window - anchor_words + 1)[
            window_starts
        ]
        is_new_position = np.diff(anchor_positions, prepend=-1) != 0
        is_boundary = (np.diff(words.rows[window_starts], prepend=-1) != 0) | (
            is_new_position.cumsum() % MAX_ANCHORS == 0
        )
        is_boundary[1:] |= hashes[anchor_positions[1:]] != hashes[anchor_positions[:-1]]
        segment_starts = np.flatnonzero(is_boundary & is_new_position)
        rows = words.rows[window_starts[segment_starts]]
        yield pa.record_batch(
            {
                "anchor": hashes[anchor_positions[segment_starts]],
                "doc_id": batch["doc_id"].take(rows),
                "start": (window_starts[segment_starts] - words.offsets[rows]).astype(
                    np.int32
                ),
                "n_words": (
                    np.diff(segment_starts, append=len(window_starts)) + window - 1
                ).astype(np.int32),
                "n_anchors": np.add.reduceat(
                    is_new_position, segment_starts, dtype=np.int32
                ),
            }
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values, using range doubling."""
    min_indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_indices = np.where(
            values[step:] < values[:-step], min_indices[step:], min_indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return min_indices


def _extract_segment_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words.of(batch["text"])
        rows = pc.list_parent_indices(batch["segments"]).to_numpy()
        block, start, n_words = batch["segments"].flatten().flatten()
        text = _join_words(
            words, words.offsets[rows] + start.to_numpy(), n_words.to_numpy()
        )
        yield pa.record_batch(
            {
                "block": block,
                "doc_id": batch["doc_id"].take(rows),
                "start": start,
                "text": text,
            }
        )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``_FOUND`` rows: Lempel-Ziv factors (null ``window``) and the distinct windows of salted (odd-ID) blocks."""
    for segments in chunk_batches_by_key(batches, "block"):
        is_salted = segments["block"].to_numpy() % 2 == 1
        for subset, emit_windows in (
            (segments.filter(~is_salted), False),
            (segments.filter(is_salted), True),
        ):
            words = Words.of(subset["text"])
            reference = ReferenceBlock(words, window)
            starts, lengths, _ = reference.parse()
            yield _to_document_spans(
                subset,
                words,
                starts,
                lengths,
                pa.nulls(len(starts), pa.string()),
                np.ones(len(starts), bool),
            )
            if emit_windows:
                starts, is_repeated = reference.distinct_windows()
                lengths = np.full(len(starts), window)
                yield _to_document_spans(
                    subset,
                    words,
                    starts,
                    lengths,
                    _join_words(words, starts, lengths),
                    is_repeated,
                )


def _to_document_spans(
    segments: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    *extra_columns,
) -> pa.RecordBatch:
    """Convert block-relative word offsets to document-relative spans."""
    rows = words.rows[starts]
    doc_starts = segments["start"].to_numpy()[rows] + starts - words.offsets[rows]
    return pa.record_batch(
        [
            segments["doc_id"].take(rows),
            doc_starts,
            doc_starts + lengths,
            *extra_columns,
        ],
        schema=_FOUND,
    )


def _join_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    span_words = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    return pc.binary_join(
        build_list_array(lengths_to_offsets(lengths), span_words), " "
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    words = Words.of(texts)
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        words.offsets[rows] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    size = len(words.codes) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        > 0
    )

    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    for row in np.unique(rows):
        text = cleaned_texts[row]
        parts = np.array(_WORD_AND_GAP.findall(text), object)
        retained_parts = parts[~is_removed[words.offsets[row] : words.offsets[row + 1]]]
        cleaned_texts[row] = text[: len(text) - len(text.lstrip())] + b"".join(
            retained_parts
        )
    return {
        "text": pa.array(cleaned_texts, pa.string()),
        "n_words": words.counts,
        "n_removed": words.totals(is_removed),
    }
