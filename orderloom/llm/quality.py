"""Text quality classifier using an SVM with naive Bayes features (NBSVM).

N-gram indicators are scaled by their log-count ratio between the classes and used to fit a linear
hinge-loss model, following Wang and Manning, "Baselines and Bigrams" (2012). Features include both
word and word-shape n-grams, since casing, punctuation and repetition indicate low-quality text
regardless of vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderloom.llm.arrays import Ragged, mix64, is_run_start, sigmoid, sorted_buckets
from orderloom.llm.batches import Columns, apply_text_udf
from orderloom.llm.training import ClassSample, count_by_class, fit_linear_svm
from orderloom.llm.words import Words, hash_ngrams

# Word features and shape features each use 2 ** FAMILY_BITS hash buckets.
FAMILY_BITS = 17
N_FEATURES = 2 << FAMILY_BITS


def _classify_byte(byte: bytes) -> int:
    if byte.isupper():
        return ord("A")
    if byte.isdigit():
        return ord("0")
    return ord("a") if byte.islower() or not byte.isascii() else ord(byte)


BYTE_SHAPES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint64
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted log-count ratios, SVM parameters, and the slope that converts margins to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is high quality. Null is treated as empty."""
        return apply_text_udf(self._score, "score double", text)["score"]

    def _score(self, texts: pa.Array) -> Columns:
        feature_ids = indicators(texts)
        features = _normalize_features(feature_ids, self.ratios)
        margins = (
            features.holding(features.values * self.weights[feature_ids.values]).sums()
            + self.bias
        )
        return {"score": sigmoid(self.slope * margins.astype(np.float64))}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    cost: float = 4.0,
) -> QualityModel:
    """Train on the ``docs`` labelled 1 (high quality) or 0 in ``labels``, joined on ``doc_id``.

    Log-count ratios use all labelled documents, while the SVM uses at most ``max_examples``. Other
    labels, including null, are ignored. With no labels every score is 0.5, and with a single class
    every score is biased toward that class.
    """
    labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    labels = labels.where(col("label").isin(0, 1))
    ratios = log_count_ratios(count_by_class(docs, labels, indicators, N_FEATURES))
    examples = ClassSample.draw(labels, max_examples).collect(
        docs,
        lambda texts: {"columns": indicators(texts).to_arrow()},
        "columns array<int>",
    )
    feature_ids = Ragged.from_arrow(examples["columns"])
    signs = 2.0 * examples["label"].to_numpy()[:, None] - 1
    weights, bias = fit_linear_svm(
        feature_ids, _normalize_features(feature_ids, ratios), signs, N_FEATURES, cost
    )
    # By Laplace's rule of succession, n examples beyond the margin give odds of n + 1 to 1 there.
    slope = float(np.log1p(len(signs)))
    return QualityModel(ratios, weights[:, 0].astype(np.float32), float(bias[0]), slope)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's frequency in class 1 to class 0, or 0 if unseen.

    Smoothing splits two pseudo-counts by class size, so rarity alone favours neither class.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 2 / totals.sum()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def indicators(texts: pa.Array) -> Ragged:
    """Return hashed features per text: word 1-2-grams, shape 1-3-grams and a log2 length bucket."""
    words = Words.of(texts)
    hashes = words.hashes()
    shapes = _extract_word_shapes(words, hashes)
    length_buckets = Ragged(
        mix64(~np.log2(hashes.sizes + 1).astype(np.uint64)), np.arange(len(texts) + 1)
    )
    families = [
        [hashes, hash_ngrams(hashes, 2)],
        [length_buckets, *(hash_ngrams(shapes, n) for n in (1, 2, 3))],
    ]
    parts = [
        part.holding(part.values >> np.uint64(1) | np.uint64(family_id << 63))
        for family_id, family_parts in enumerate(families)
        for part in family_parts
    ]
    return sorted_buckets(parts, FAMILY_BITS + 1)


def _extract_word_shapes(words: Words, hashes: Ragged) -> Ragged:
    """Hash each word's first and last byte classes and whether it repeats the previous word."""
    data = np.frombuffer(words.data, np.uint8)
    is_repeat = ~(is_run_start(hashes.values) | is_run_start(hashes.owners))
    boundary_classes = (
        BYTE_SHAPES[data[words.start]] << np.uint64(8)
        | BYTE_SHAPES[data[words.end - 1]]
    )
    return hashes.holding(mix64(boundary_classes << np.uint64(1) | is_repeat))


def _normalize_features(feature_ids: Ragged, ratios: np.ndarray) -> Ragged:
    """Return each text's ratios, clipping word and shape features separately to unit L2 norm."""
    values = ratios[feature_ids.values]
    is_shape = feature_ids.values >= 1 << FAMILY_BITS
    family_offsets = np.empty(2 * len(feature_ids) + 1, np.int64)
    family_offsets[::2] = feature_ids.bounds
    family_offsets[1::2] = feature_ids.bounds[1:] - feature_ids.where(is_shape).sizes
    norms = np.sqrt(Ragged(np.square(values), family_offsets).sums())
    return feature_ids.holding(
        values / np.repeat(np.maximum(norms, 1), np.diff(family_offsets))
    )
