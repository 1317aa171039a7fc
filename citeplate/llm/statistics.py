"""Structural text statistics (counts and ratios) used as features by both quality models."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from citeplate.llm.words import Words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "symbol_share",
    "dup_line_share",
    "repeat_word_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "short_word_share",
    "upper_case_share",
    "letterless_share",
    "exclamation_share",
    "sentence_end_share",
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
SHORT_WORD_CHARS = 3


def compute_text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for each text. All values are 0 for a text without words.

    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by repeated trigrams, including the first occurrence.
    """
    word_lengths = pc.utf8_length(words.vocabulary)
    n_lines, n_distinct_lines = _count_lines(texts)
    n_distinct_words, top_word_counts, n_repeat_words = _compute_repetition_counts(
        words
    )

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(words.each(vocab_values))

    def per_word(count: np.ndarray) -> np.ndarray:
        return count / np.maximum(words.counts, 1)

    word_chars = sum_per_text(word_lengths)
    n_symbols = sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN))
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(per_word(word_chars)),
        "log_line_words": np.log1p(words.counts / np.maximum(n_lines, 1)),
        "symbol_share": n_symbols / np.maximum(word_chars, 1),
        "dup_line_share": (n_lines - n_distinct_lines) / np.maximum(n_lines, 1),
        "repeat_word_share": per_word(n_repeat_words),
        "stutter_share": per_word(words.totals(is_consecutive_repeat)),
        "distinct_word_share": per_word(n_distinct_words),
        "top_word_share": per_word(top_word_counts),
        "short_word_share": per_word(
            sum_per_text(pc.less_equal(word_lengths, SHORT_WORD_CHARS))
        ),
        "upper_case_share": per_word(sum_per_text(pc.utf8_is_upper(words.vocabulary))),
        "letterless_share": per_word(
            sum_per_text(pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL")))
        ),
        "exclamation_share": per_word(
            sum_per_text(pc.ends_with(words.vocabulary, "!"))
        ),
        "sentence_end_share": per_word(
            sum_per_text(pc.ends_with(words.vocabulary, "."))
        ),
    }


def build_ratio_matrix(statistics: dict[str, np.ndarray] | pa.Table) -> np.ndarray:
    """Build a feature matrix with one row per text and one column per name in ``RATIO_COLUMNS``."""
    return np.column_stack([np.asarray(statistics[name]) for name in RATIO_COLUMNS])


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[codes]
        > 0
    )
    rows = pc.list_parent_indices(lines).to_numpy()[has_word]
    distinct_rows = np.unique(rows << 32 | codes[has_word]) >> 32
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_rows, minlength=len(texts)
    )


def _compute_repetition_counts(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word count, highest word frequency, and number of words in repeated n-grams."""
    ngram_ids, distinct_keys = pd.factorize(
        words.rows * len(words.vocabulary) + words.codes
    )
    distinct_rows = distinct_keys // max(len(words.vocabulary), 1)
    top_word_counts = np.zeros(words.n_texts, np.int64)
    np.maximum.at(top_word_counts, distinct_rows, np.bincount(ngram_ids))

    # Assign collision-free n-gram IDs, adding one word per iteration. An n-gram can only repeat if its prefix does.
    starts = np.arange(len(ngram_ids))
    remaining = words.remaining()
    for length in range(1, REPEAT_WINDOW):
        can_extend = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
            remaining[starts] > length
        )
        starts = starts[can_extend]
        ngram_ids, _ = pd.factorize(
            ngram_ids[can_extend] * len(words.vocabulary) + words.codes[starts + length]
        )
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return (
        np.bincount(distinct_rows, minlength=words.n_texts),
        top_word_counts,
        words.totals(is_covered),
    )
