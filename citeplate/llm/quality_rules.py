"""Quality rules: two fixed thresholds, followed by gradient-boosted trees over text statistics.

The trees are trained on a bounded sample of labelled documents. Scoring a corpus takes one pass with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citeplate.llm import boosted_trees
from citeplate.llm.boosted_trees import BoostingConfig, Ensemble
from citeplate.llm.corpus import sample_labelled_documents, with_struct_fields
from citeplate.llm.odds import probability
from citeplate.llm.statistics import (
    COUNT_COLUMNS,
    RATIO_COLUMNS,
    build_ratio_matrix,
    compute_text_statistics,
)
from citeplate.llm.words import Words, make_text_udf

# Force the score to be non-increasing (-1) or non-decreasing (1) in these features, regardless of label noise.
MONOTONIC_CONSTRAINTS = {
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
    "upper_case_share": -1,
    "letterless_share": -1,
    "exclamation_share": -1,
    "distinct_word_share": 1,
}

_RATIOS_SCHEMA = ", ".join(f"{name}: double" for name in RATIO_COLUMNS)
_VERDICT_SCHEMA = (
    ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    + ", base_failed: boolean, kept: boolean, score: double"
)


@dataclass(frozen=True)
class QualityRules:
    """A trained tree ensemble and its filtering thresholds."""

    trees: Ensemble
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add ``statistics.COUNT_COLUMNS``, ``base_failed``, ``kept`` and the model's ``score`` to every row.

        ``base_failed`` is true if a text has fewer than ``min_words`` words (including null and empty texts)
        or more than ``max_repeat_percent`` of its words in repeated n-grams. Any other text is kept if its
        score is at least ``min_score``. Duplicate rows each get the same result. Existing columns with these
        names are overwritten, and empty input returns no rows.
        """
        return with_struct_fields(
            documents, make_text_udf(self._verdicts, _VERDICT_SCHEMA)("text")
        )

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, with only the input columns."""
        return documents.filter(
            make_text_udf(self._verdicts, _VERDICT_SCHEMA)("text")["kept"]
        )

    def _verdicts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        statistics = compute_text_statistics(texts, Words.of(texts))
        n_words = statistics["n_words"]
        n_repeat_words = statistics["n_repeat_words"]
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        score = probability(self.trees.log_odds(build_ratio_matrix(statistics)))
        result = {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= self.min_score),
            "score": score,
        }
        return {name: statistics[name] for name in COUNT_COLUMNS} | result


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    monotonic_constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> QualityRules:
    """Train on at most ``max_examples`` labelled documents, where label 1 means high quality.

    ``monotonic_constraints`` maps ratio names to 1 (non-decreasing score) or -1 (non-increasing score).
    With no labels, every score is 0.5, so only the fixed thresholds reject documents.
    """
    if unknown := monotonic_constraints.keys() - set(RATIO_COLUMNS):
        raise ValueError(f"there are no statistics named {sorted(unknown)}")
    sample = sample_labelled_documents(
        documents.select("doc_id", "text"), labels, label_column, max_examples
    )
    with_ratios = with_struct_fields(
        sample, make_text_udf(_compute_ratios, _RATIOS_SCHEMA)("text")
    )
    examples = with_ratios.drop("text").toArrow().sort_by("doc_id")
    directions = [monotonic_constraints.get(name, 0) for name in RATIO_COLUMNS]
    return QualityRules(
        boosted_trees.fit(
            build_ratio_matrix(examples),
            np.asarray(examples["label"]),
            directions,
            boosting_config,
        )
    )


def _compute_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    statistics = compute_text_statistics(texts, Words.of(texts))
    return {name: statistics[name] for name in RATIO_COLUMNS}
