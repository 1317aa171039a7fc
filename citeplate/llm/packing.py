"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a fixed number of windows (bins) open. A piece goes to the best-fitting window, and when
none has enough space the fullest is emitted (Csirik and Johnson, "Bounded space on-line bin packing: best is
better than first", Algorithmica 2001). Windows still open when the tasks finish are merged in
further levels, each with far fewer tasks. The corpus itself is never shuffled.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from citeplate.llm.corpus import deduplicate_by_id, materialize_and_aggregate
from citeplate.llm.tokens import ID_TYPE, Encoder
from citeplate.llm.words import chunk_batches, lengths_to_offsets
from citeplate.operators.sizing import input_bytes

PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "task": pa.int32(),
    }
)

# Compressed input per task. Larger tasks leave fewer windows open overall and encounter fewer unseen words.
BYTES_PER_TASK = 128 * 1024 * 1024
# Number of tasks whose open windows are merged by one task at the next level.
MERGE_FAN_IN = 256
TOKENS_PER_BATCH = 1_000_000

# A sequence id is bit-packed from the level, the task id and the sequence number within the task.
_TASK_BITS, _NUMBER_BITS = 27, 32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing."""

    capacity: int = 2048
    n_open: int = 64
    max_gap: int = 8
    """Maximum unused token slots in an emitted window. A larger gap is filled by splitting a piece."""

    def __post_init__(self):
        if self.n_open < 1 or not 0 <= self.max_gap < self.capacity:
            raise ValueError(
                "packing needs an open window, and a gap that is smaller than the capacity"
            )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Piece(
            self.doc_id,
            self.start + start,
            len(ids) // ID_TYPE.itemsize,
            self.doc_tokens,
            ids,
        )


class _Window(NamedTuple):
    room: int
    pieces: list[Piece]


class OpenWindows:
    """A buffer of at most ``n_open`` partially filled sequences, sorted by ascending free space."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self._open: list[_Window] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece of any length and yield any completed sequences."""
        for start in range(0, piece.length, self._packing.capacity):
            yield from self._place(
                piece.part(start, start + self._packing.capacity), self._packing.n_open
            )

    def leftovers(self) -> list[Piece]:
        return [piece for window in self._open for piece in window.pieces]

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all windows by repeatedly repacking the emptiest. Only the last sequence's gap may exceed ``max_gap``."""
        while len(self._open) > 1:
            for piece in self._open.pop().pieces:
                yield from self._place(piece, n_open=1)
        if self._open:
            yield self._open.pop().pieces

    def _place(self, piece: Piece, n_open: int) -> Iterator[list[Piece]]:
        capacity = self._packing.capacity
        max_gap = self._packing.max_gap
        while (
            len(self._open) >= n_open
            and self._open[-1].room < piece.length < capacity - max_gap
        ):
            fullest = self._open.pop(0)
            yield [*fullest.pieces, piece.part(0, fullest.room)]
            piece = piece.part(fullest.room, piece.length)
        best_fit_index = bisect.bisect_left(
            self._open, piece.length, key=attrgetter("room")
        )
        free_space, pieces = (
            self._open.pop(best_fit_index)
            if best_fit_index < len(self._open)
            else (capacity, [])
        )
        pieces.append(piece)
        if free_space - piece.length <= max_gap:
            yield pieces
        else:
            bisect.insort(
                self._open,
                _Window(free_space - piece.length, pieces),
                key=attrgetter("room"),
            )


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise and pack documents, returning ``doc_id, start, length, doc_tokens, ids, sequence_id, offset`` per piece.

    ``tokenizer`` is tokenizer JSON, as returned by ``tokens.read_tokenizer_json``. Each document is encoded as its
    token ids followed by ``end_id``, so a null or empty text yields only that id. Long texts span multiple sequences.
    ``ids`` holds little-endian unsigned 32-bit integers. Every token is in exactly one piece, pieces are contiguous
    from offset 0, and all sequences but one are within ``max_gap`` of capacity. Sequence ids are not consecutive.

    Rows are deduplicated by ``doc_id``, and all rows with a null id are packed. Identical texts with
    different ids are each packed. Other columns are ignored, and empty input returns no pieces.
    """
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(input_bytes(texts) / BYTES_PER_TASK),
    )
    pack_partition = partial(
        _pack_texts, tokenizer=tokenizer, end_id=end_id, packing=packing
    )
    level_input = texts.coalesce(min(n_tasks, 2**_TASK_BITS))
    level_outputs = []
    while True:
        packed = level_input.mapInArrow(pack_partition, from_arrow_schema(PIECES))
        pieces, max_open_task = materialize_and_aggregate(
            packed, F.max(when(col("sequence_id").isNull(), col("task")))
        )
        level_outputs.append(pieces.where("sequence_id IS NOT NULL").drop("task"))
        if max_open_task is None:
            return reduce(DataFrame.union, level_outputs)
        n_tasks = max_open_task // MERGE_FAN_IN + 1
        leftovers = pieces.where("sequence_id IS NULL").repartitionById(n_tasks, "task")
        level_input = leftovers.sortWithinPartitions(
            desc("length"), "doc_id", "start", "ids"
        )
        pack_partition = partial(
            _merge_leftovers,
            level=len(level_outputs),
            packing=packing,
            is_last=n_tasks == 1,
        )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack`` into sequences, returning ``sequence_id, n_tokens, boundaries, ids``.

    ``boundaries`` holds the start offset of each piece. ``ids`` is padded to ``capacity``, unless
    ``n_tokens`` is a power of two, in which case the sequence can be batched without padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _pack_texts(
    batches: Iterator[pa.RecordBatch],
    tokenizer: str,
    end_id: int,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    def encode_documents() -> Iterator[Piece]:
        encoder = Encoder(tokenizer)
        eos_bytes = np.array(end_id, ID_TYPE).tobytes()
        for batch in chunk_batches(batches):
            ids, lengths = encoder.encode(batch["text"])
            # Arrow's memory pool would otherwise retain the freed buffers, even once the worker is idle.
            pa.default_memory_pool().release_unused()
            for doc_id, start, length in zip(
                batch["doc_id"].to_pylist(),
                lengths_to_offsets(lengths),
                lengths.tolist(),
            ):
                yield Piece(
                    doc_id,
                    0,
                    length + 1,
                    length + 1,
                    ids[start : start + length].tobytes() + eos_bytes,
                )

    return _pack_pieces(encode_documents(), 0, packing, is_last=False)


def _merge_leftovers(
    batches: Iterator[pa.RecordBatch], level: int, packing: PackingConfig, is_last: bool
) -> Iterator[pa.RecordBatch]:
    pieces = (
        Piece(**row)
        for batch in batches
        for row in batch.select(Piece._fields).to_pylist()
    )
    return _pack_pieces(pieces, level, packing, is_last)


def _pack_pieces(
    pieces: Iterable[Piece], level: int, packing: PackingConfig, is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Pack one partition into ``PIECES`` batches. Pieces deferred to the next level have a null ``sequence_id``."""
    partition_id = TaskContext.get().partitionId()
    windows = OpenWindows(packing)

    def generate_sequences() -> Iterator[list[Piece]]:
        for piece in pieces:
            yield from windows.add(piece)
        if is_last:
            yield from windows.finish()

    sequences_with_ids = enumerate(
        generate_sequences(), (level << _TASK_BITS | partition_id) << _NUMBER_BITS
    )
    for batch in itertools.batched(
        sequences_with_ids, max(1, TOKENS_PER_BATCH // packing.capacity)
    ):
        rows = []
        for sequence_id, sequence in batch:
            offsets = itertools.accumulate(
                (piece.length for piece in sequence), initial=0
            )
            rows += [
                (*piece, sequence_id, offset, partition_id)
                for piece, offset in zip(sequence, offsets)
            ]
        yield pa.record_batch(list(zip(*rows)), schema=PIECES)
    if rows := [(*piece, None, None, partition_id) for piece in windows.leftovers()]:
        yield pa.record_batch(list(zip(*rows)), schema=PIECES)
