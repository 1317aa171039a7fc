"""Finding benchmark text in a training corpus with spaced seeds, using built-in functions only.

After Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov, Noé and Roytberg, "Multiseed lossless
filtration" (2005). A mask hashes the words under its ones and ignores those under its zeros, so a seed
survives substitutions there. The masks are chosen such that every overlap contains an intact seed. Seeds
of the benchmark and of the corpus are joined, and the words around each hit are compared. Items that are
shorter than a window get a lighter mask, which the corpus is hashed under only if there are such items.

The benchmark's seeds are broadcast in blocks of a bounded size, and the corpus is scanned once per block.
Only hits are shuffled.

A seed that many items share, as those of a prompt template do, is crowded. It gives one hit for all of them,
and the windows around that hit are hashed again under every mask that ignores just the allowed number of
words. Equal hashes then are overlaps, so the work grows with the documents plus the items, not their product.
"""

import itertools
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from citeplate.functions import let
from citeplate.llm.corpus import (
    UNSPACED_SCRIPT_RANGES,
    filter_by_ids,
    get_texts_with_id,
    deduplicate_by_id,
    store,
    materialize_and_count,
    materialize_and_aggregate,
)
from citeplate.operators.joins import lookup_join

logger = logging.getLogger(__name__)

# Words are runs of letters and digits in lower case, so case, punctuation and layout hide nothing.
BETWEEN_WORDS = r"[^\p{L}\p{N}\p{M}]+"
# In a script without spaces, each letter or digit with its marks is a word.
UNSPACED_WORD = rf"[{UNSPACED_SCRIPT_RANGES}&&[\pL\pN]]\pM*"

SEEDS_PER_BLOCK = 3_000_000
# Items are cut into passages of this many windows, so verifying a hit takes the same time for any item.
WINDOWS_PER_PASSAGE = 64
# A seed that the benchmark has at more places than this is crowded.
MAX_PLACES_PER_SEED = 16


def _get_mask_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "1"]


def _find_uncovered_substitutions(
    masks: Sequence[str], n_words: int, n_substitutions: int
) -> tuple[int, ...] | None:
    """Places of substitutions that leave no seed of ``n_words`` intact, if there are any."""
    placements = [
        {shift + place for place in _get_mask_positions(mask)}
        for mask in masks
        for shift in range(n_words - len(mask) + 1)
    ]
    choices = itertools.combinations(range(n_words), n_substitutions)
    return next(
        (
            changed
            for changed in choices
            if not any(ones.isdisjoint(changed) for ones in placements)
        ),
        None,
    )


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as an overlap: ``window`` aligned words of which at most ``max_substitutions`` differ.

    A shorter item must appear whole, with proportionally fewer substitutions.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is made of ones and zeros, and starts and ends with a one"
            )
        if (
            changed := _find_uncovered_substitutions(
                self.masks, self.window, self.max_substitutions
            )
        ) is not None:
            raise ValueError(
                f"these masks miss an overlap with substitutions at {changed}"
            )

    def substitutions_in(self, n_words: int) -> int:
        return self.max_substitutions * min(n_words, self.window) // self.window

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """The masks for an item that has words. A short one gets the heaviest periodic mask that misses nothing."""
        if n_words >= self.window:
            return self.masks
        lengths = range(1, n_words + 1)
        periodic = sorted(
            {
                (("1" * run + "0") * n_words)[:span].rstrip("0")
                for run in lengths
                for span in lengths
            }
        )
        lossless = (
            mask
            for mask in periodic
            if _find_uncovered_substitutions(
                [mask], n_words, self.substitutions_in(n_words)
            )
            is None
        )
        return (max(lossless, key=lambda mask: mask.count("1")),)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """``doc_id, item_id, start, end``: the documents' spans of words that overlap an item of ``item_id, text``.

    Together the spans cover every overlapping window, and they may overlap each other. An item shorter
    than a window must appear whole, however short it is. One without words can't be searched, and a warning
    says how many there are. Items that have a passage in common are reported as the smallest of their ids,
    and so are items that a window matches in the same words, if all the seeds of those words are crowded.
    """
    return _compute_overlaps(
        get_texts_with_id(deduplicate_by_id(documents)), benchmark, overlap
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """``doc_id, contaminated, n_overlap_words, n_items, first_item_id`` for every document.

    A null or empty text is clean, and so is everything if the benchmark is empty. Rows that repeat an id
    give one row, and a row without an id is clean. ``n_items`` counts the items that ``find_overlaps`` reports,
    so repeated ones count once. Other columns of either table are ignored, and an empty corpus gives no rows.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    spans = _compute_overlaps(get_texts_with_id(texts), benchmark, overlap)
    words = spans.select(
        "doc_id",
        "item_id",
        explode(sequence("start", col("end") - 1)).alias("position"),
    )
    found = words.groupBy("doc_id").agg(
        size(collect_set("position")).cast("bigint").alias("n_overlap_words"),
        count_distinct("item_id").alias("n_items"),
        F.min("item_id").alias("first_item_id"),
    )
    flagged = (
        texts.select("doc_id")
        .join(store(found), "doc_id", "left")
        .fillna(0, ["n_overlap_words", "n_items"])
    )
    return flagged.select(
        "doc_id", (col("n_overlap_words") > 0).alias("contaminated"), *found.columns[1:]
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The documents that ``flag_contaminated`` finds clean, one row each, with all their columns."""
    distinct = deduplicate_by_id(documents)
    overlaps = _compute_overlaps(get_texts_with_id(distinct), benchmark, overlap)
    return filter_by_ids(distinct, overlaps.select("doc_id").distinct(), "left_anti")


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    passages, lengths = materialize_and_aggregate(
        _split_into_passages(_items(benchmark), overlap),
        collect_set(_window_length(overlap)),
    )
    masks_by_length = {
        length: overlap.masks_for(length) for length in lengths or [overlap.window]
    }
    masks = sorted(set().union(*masks_by_length.values()))
    is_used = lit(
        [
            [mask in masks_by_length.get(n, ()) for mask in masks]
            for n in range(overlap.window + 1)
        ]
    )
    seeded = _explode_seeds(passages, masks, "offset").filter(
        is_used[_window_length(overlap)][col("mask")]
    )
    places = seeded.select("seed", "passage", "offset")
    counts = places.groupBy("seed").count()
    crowded, n_crowded = materialize_and_count(
        counts.filter(col("count") > MAX_PLACES_PER_SEED).select("seed")
    )
    seeds = lookup_join(places, crowded, "seed", "left_anti").unionByName(
        crowded, allowMissingColumns=True
    )
    hits = _find_seed_hits(texts, seeds, masks, overlap)

    spans = _matching_spans(col("words"), col("excerpt"), col("shift"), overlap)
    verified = lookup_join(hits, passages, "passage").select(
        "doc_id", "item_id", inline(spans)
    )
    if not n_crowded:
        return verified
    windows = _get_candidate_windows(
        lookup_join(places, crowded, "seed", "left_semi"), passages, masks, overlap
    )
    return verified.union(
        _find_matching_windows(hits.filter("passage IS NULL"), windows, overlap)
    )


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, masks: Sequence[str], overlap: OverlapConfig
) -> DataFrame:
    """``doc_id, passage, shift, excerpt`` for each alignment of a passage with a text that a seed suggests.

    A crowded seed names no passage. All such hits in one stretch of a text share an excerpt with their windows.
    """
    corpus = _explode_seeds(
        texts.select("doc_id", _word_hashes(col("text")).alias("words")),
        masks,
        "position",
    )
    position = col("position")
    margin = overlap.window - 1
    shift = coalesce(
        position - col("offset"), position - position % WINDOWS_PER_PASSAGE - margin
    )
    excerpt = F.slice(
        "words", greatest(shift, lit(0)) + 1, WINDOWS_PER_PASSAGE + 2 * margin
    )
    hits = (
        corpus.join(block, "seed")
        for block in _iter_broadcast_blocks(seeds, coalesce("passage", "seed"))
    )
    aligned = (
        block.select(
            "doc_id", "passage", shift.alias("shift"), excerpt.alias("excerpt")
        )
        for block in hits
    )
    return reduce(DataFrame.union, (store(block.distinct()) for block in aligned))


def _iter_broadcast_blocks(seeds: DataFrame, key: Column) -> Iterator[DataFrame]:
    """Cut seeds into blocks to broadcast, by the hash ``key``. Store each block's result before taking the next."""
    stored, n_seeds = materialize_and_count(seeds)
    n_blocks = max(1, math.ceil(n_seeds / SEEDS_PER_BLOCK))
    return (
        broadcast(stored.filter(pmod(key, lit(n_blocks)) == number))
        for number in range(n_blocks)
    )


def _word_hashes(text: Column) -> Column:
    spaced = regexp_replace(lower(text), UNSPACED_WORD, " $0 ")
    return transform(
        array_remove(split(spaced, BETWEEN_WORDS), ""), lambda word: xxhash64(word)
    )


def _window_length(overlap: OverlapConfig) -> Column:
    return least(size("words"), lit(overlap.window))


def _items(benchmark: DataFrame) -> DataFrame:
    """``item_id, words`` of the items that have words."""
    hashed = benchmark.select("item_id", _word_hashes(col("text")).alias("words"))
    has_words = zeroifnull(array_size("words")) > 0
    items, n_empty = materialize_and_aggregate(hashed, count_if(~has_words))
    if n_empty:
        logger.warning(
            "%d benchmark items have no words and could not be searched", n_empty
        )
    return items.filter(has_words)


def _split_into_passages(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """``passage, words, item_id``: distinct stretches of the items, such that each window lies in one of them."""
    last_window = greatest(array_size("words") - overlap.window, lit(0))
    starts = items.withColumn(
        "start", explode(sequence(lit(0), last_window, lit(WINDOWS_PER_PASSAGE)))
    )
    words = F.slice(
        "words", col("start") + 1, WINDOWS_PER_PASSAGE + overlap.window - 1
    ).alias("words")
    return (
        starts.groupBy(words)
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("passage", xxhash64("words"))
    )


def _explode_seeds(rows: DataFrame, masks: Sequence[str], position: str) -> DataFrame:
    """One row with a ``seed`` for each position in ``words`` and each ``mask``, by number, that fits there.

    Generated code streams these rows into the join without copying ``words``.
    """
    words, at = col("words"), col(position)

    def seed(number: int, mask: str) -> Column:
        hashed = xxhash64(
            lit(number),
            *(get(words, at + place) for place in _get_mask_positions(mask)),
        )
        return when(at + len(mask) <= size(words), hashed)

    positions = rows.withColumn(position, explode(sequence(lit(0), array_size(words))))
    seeds = array(*itertools.starmap(seed, enumerate(masks)))
    return positions.select("*", posexplode(seeds).alias("mask", "seed")).filter(
        "seed IS NOT NULL"
    )


def _matching_spans(
    passage: Column, excerpt: Column, shift: Column, overlap: OverlapConfig
) -> Column:
    """The longest spans over which a passage agrees well enough with the text that it starts ``shift`` words into.

    ``excerpt`` is that text from there on, or from its start if ``shift`` is negative.
    """
    first = greatest(-shift, lit(0))
    end = least(size(passage), first + size(excerpt))
    length = least(size(passage), lit(overlap.window))
    n_allowed = lit(list(map(overlap.substitutions_in, range(overlap.window + 1))))[
        length
    ]
    differing = F.filter(
        sequence(first, end - 1), lambda place: passage[place] != excerpt[place - first]
    )

    def between(borders: Column) -> Column:
        def span(border: Column, number: Column) -> Column:
            stop = coalesce(get(borders, number + n_allowed + 1), end)
            return struct(
                (shift + border + 1).alias("start"), (shift + stop).alias("end")
            )

        return transform(borders, span)

    spans = let(array_prepend(differing, first - 1), between)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= length)


def _get_candidate_windows(
    places: DataFrame, passages: DataFrame, masks: Sequence[str], overlap: OverlapConfig
) -> DataFrame:
    """``words, item_id``: the distinct windows that can hold a seed at one of these places. A short item is one."""
    reach = overlap.window - min(map(len, masks))
    starts = sequence(greatest(col("offset") - reach, lit(0)), "offset")
    windows = (
        places.select("passage", explode(starts).alias("start"))
        .distinct()
        .join(passages, "passage")
    )
    fitting = windows.filter(
        col("start") <= greatest(size("words") - overlap.window, lit(0))
    )
    words = F.slice("words", col("start") + 1, overlap.window).alias("words")
    return fitting.groupBy(words).agg(F.min("item_id").alias("item_id"))


def _find_matching_windows(
    hits: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """``doc_id, item_id, start, end`` for the windows of the hits' excerpts that overlap one of ``windows``."""
    theirs, shortest = materialize_and_aggregate(windows, F.min(size("words")))
    seeds = (
        _explode_window_seeds(theirs, overlap)
        .groupBy("seed")
        .agg(F.min("item_id").alias("item_id"))
    )
    own = (
        hits.withColumn("place", expr("explode(sequence(0, size(excerpt)))"))
        .withColumn(
            "length",
            explode(sequence(lit(shortest or overlap.window), lit(overlap.window))),
        )
        .filter("place + length <= size(excerpt)")
        .withColumn("start", expr("greatest(shift, 0) + place"))
        .selectExpr(
            "doc_id",
            "start",
            "start + length AS end",
            "slice(excerpt, place + 1, length) AS words",
        )
    )
    matches = (
        _explode_window_seeds(own, overlap).join(block, "seed")
        for block in _iter_broadcast_blocks(seeds, col("seed"))
    )
    spans = (block.select("doc_id", "item_id", "start", "end") for block in matches)
    return reduce(DataFrame.union, (store(block.distinct()) for block in spans))


def _explode_window_seeds(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """One row with a ``seed`` for each way to ignore as many of a window's ``words`` as may be substituted.

    The hash is an exclusive or of one term per word, so ignoring a word takes one step.
    """
    terms = transform("words", lambda word, place: xxhash64(word, place, size("words")))
    whole = aggregate(
        "terms", lit(0).cast("bigint"), lambda total, term: total.bitwiseXOR(term)
    )
    choices = (
        itertools.combinations(range(n), overlap.substitutions_in(n))
        for n in range(overlap.window + 1)
    )
    # No word has the place -1. It keeps an empty choice a list of integers.
    ignored = explode(
        lit([[list(choice) or [-1] for choice in each] for each in choices])[
            size("terms")
        ]
    )
    seed = col("whole")
    for number in range(overlap.max_substitutions):
        seed = seed.bitwiseXOR(zeroifnull(get("terms", get("ignored", number))))
    hashed = windows.withColumn("terms", terms).withColumn("whole", whole)
    return hashed.withColumn("ignored", ignored).withColumn("seed", seed)
