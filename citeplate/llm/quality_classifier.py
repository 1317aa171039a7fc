"""A quality classifier: a factorisation machine over hashed words, text structure statistics and metadata.

The model is trained on a bounded sample of labelled documents. Scoring a corpus takes one pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from citeplate.llm.corpus import sample_labelled_documents, quoted, with_struct_fields
from citeplate.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from citeplate.llm.odds import probability
from citeplate.llm.statistics import (
    RATIO_COLUMNS,
    build_ratio_matrix,
    compute_text_statistics,
)
from citeplate.llm.words import (
    Words,
    build_list_array,
    lengths_to_offsets,
    make_text_udf,
)

# Feature index layout: statistics, then metadata hash buckets, then word hash buckets.
METADATA_BUCKETS = 2**12
WORD_BUCKETS = 2**16
METADATA_OFFSET = len(RATIO_COLUMNS)
WORD_OFFSET = METADATA_OFFSET + METADATA_BUCKETS
N_FEATURES = WORD_OFFSET + WORD_BUCKETS

# Clip statistics to this many standard deviations from the mean so that outliers don't dominate.
MAX_Z_SCORE = 4.0
MIN_STD_DEV = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    machine: FactorizationMachine
    scaling: "_Scaling"
    metadata: tuple[str, ...]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that a text is high quality, and ``predicted``: 1 if ``score >= threshold``, else 0.

        A null text is scored as empty, using all-zero statistics and its metadata. Duplicate rows each get the
        same score. Existing columns with these names are overwritten, and empty input returns no rows.
        """

        def score_batch(texts: pa.Array, metadata: pa.Array) -> dict[str, np.ndarray]:
            score = probability(
                self.machine.log_odds(self.scaling.apply(_features(texts, metadata)))
            )
            return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

        score_udf = make_text_udf(score_batch, "score: double, predicted: int")
        return with_struct_fields(
            documents, score_udf("text", _metadata_buckets(documents, self.metadata))
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 8_000,
    training_config: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train on at most ``max_examples`` labelled documents, where label 1 means high quality.

    ``metadata`` lists additional feature columns. Numeric values are binned by order of magnitude and other
    values are categorical, with null as its own category. With no labels, every score is 0.5.
    """
    inputs = documents.select(
        "doc_id", "text", _metadata_buckets(documents, metadata).alias("metadata")
    )
    sample = sample_labelled_documents(inputs, labels, label_column, max_examples)
    features_udf = make_text_udf(
        _build_feature_arrays, "features: array<int>, values: array<float>"
    )
    encoded = with_struct_fields(sample, features_udf("text", "metadata")).drop(
        "text", "metadata"
    )
    examples = encoded.toArrow().sort_by("doc_id")
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    rows = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )

    scaler = _Scaling.fit(rows)
    model = FactorizationMachine.fit(
        scaler.apply(rows), np.asarray(examples["label"]), N_FEATURES, training_config
    )
    return QualityClassifier(model, scaler, tuple(metadata))


@dataclass(frozen=True)
class _Scaling:
    """Z-score scaler for the text statistics. Assumes every row starts with all of them, in order."""

    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, rows: SparseRows) -> "_Scaling":
        ratios = rows.values[rows.features < len(RATIO_COLUMNS)].reshape(
            -1, len(RATIO_COLUMNS)
        )
        if not len(ratios):
            return cls(np.zeros(len(RATIO_COLUMNS)), np.ones(len(RATIO_COLUMNS)))
        return cls(ratios.mean(axis=0), np.maximum(ratios.std(axis=0), MIN_STD_DEV))

    def apply(self, rows: SparseRows) -> SparseRows:
        values = rows.values.copy()
        ratio_indices = rows.offsets[:-1, None] + np.arange(len(RATIO_COLUMNS))
        values[ratio_indices] = np.clip(
            (values[ratio_indices] - self.mean) / self.spread, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        return replace(rows, values=values)


def _metadata_buckets(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        value = quoted(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            return signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))
        return value.cast("string")

    buckets = (
        pmod(xxhash64(lit(name), to_category(name)), lit(METADATA_BUCKETS))
        for name in column_names
    )
    return array(*buckets).cast("array<bigint>")


def _features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature rows. Word buckets hold the square root of relative frequency, to normalise for text length."""
    words = Words.of(texts)
    lowercase_words = replace(words, vocabulary=pc.utf8_lower(words.vocabulary))
    word_buckets = (lowercase_words.hashes() % WORD_BUCKETS).astype(np.int64)
    flat_indices = [
        (
            np.arange(len(texts))[:, None] * N_FEATURES + np.arange(len(RATIO_COLUMNS))
        ).ravel(),
        pc.list_parent_indices(metadata).to_numpy() * N_FEATURES
        + METADATA_OFFSET
        + metadata.flatten().to_numpy(),
        words.rows * N_FEATURES + WORD_OFFSET + word_buckets,
    ]
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, features = np.divmod(unique_indices, N_FEATURES)
    values = np.where(
        features < WORD_OFFSET, 1, np.sqrt(counts / np.maximum(words.counts, 1)[rows])
    )
    values[features < len(RATIO_COLUMNS)] = build_ratio_matrix(
        compute_text_statistics(texts, words)
    ).ravel()
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(offsets, features.astype(np.int32), values.astype(np.float32))


def _build_feature_arrays(texts: pa.Array, metadata: pa.Array) -> dict[str, pa.Array]:
    rows = _features(texts, metadata)
    return {
        "features": build_list_array(rows.offsets, rows.features),
        "values": build_list_array(rows.offsets, rows.values),
    }
