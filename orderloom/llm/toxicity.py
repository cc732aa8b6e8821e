"""Toxicity scoring using cumulative-link ordinal regression (McCullagh, 1980).

``P(grade > k) = sigmoid(w . x - threshold[k])``: all grades share the same word and stem weights
and differ only in their ordered thresholds. Weights are non-negative, so abuse cannot be hidden by
padding it with benign text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderloom.llm.arrays import Ragged, mix64, sigmoid, sorted_buckets, top_bits
from orderloom.llm.batches import Columns, apply_text_udf
from orderloom.llm.training import ClassSample, count_by_class
from orderloom.llm.words import Words

# Each term is counted in two hash tables of 2 ** TABLE_BITS buckets and must be selected in both.
# With a single table, some benign word in a long text would often collide with a toxic term.
TABLE_BITS = 20
STEM_BYTES = (4, 5, 6, 7, 8)
# Cap on term frequency: repeats raise the score, but length alone should not raise the grade.
MAX_MENTIONS = 3
# A term is selected as a feature if the log-likelihood ratio of its association with toxic grades
# reaches MIN_EVIDENCE and it is more than MIN_LIFT times as frequent in those grades.
MIN_EVIDENCE = 6.0
MIN_LIFT = 3.0
STEPS = 400
STEP_SIZE = 1.0
# Keeps the adaptive lasso penalty finite for terms with zero weight in the initial fit.
WEIGHT_FLOOR = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal model: ascending grades, the thresholds between them, and term weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Score the full text and return a struct of ``severity``, ``grade`` and ``toxic``.

        ``severity`` is the expected grade, ``grade`` is the median (the lower on a tie), and
        ``toxic`` is true if ``grade`` is above 0. Null and empty texts get the minimum severity.
        """
        return apply_text_udf(
            self._assess, "severity double, grade int, toxic boolean", text
        )

    def _assess(self, texts: pa.Array) -> Columns:
        term_ids = _lookup_terms(texts, self.terms)
        scores = term_ids.holding(self.weights[term_ids.values]).sums()
        p_above = sigmoid(scores[:, None] - self.thresholds)
        grade = self.grades[(p_above > 0.5).sum(axis=1)]
        severity = self.grades[0] + (p_above * np.diff(self.grades)).sum(axis=1)
        return {"severity": severity, "grade": grade, "toxic": grade > 0}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined to ``labels`` by ``doc_id``, graded from 0 (benign) upwards.

    Up to ``max_terms`` features are selected using counts over all labelled documents. The
    regression is fitted with an L1 ``penalty`` on at most ``max_examples`` documents, reweighted to
    the true grade distribution. A second fit divides each term's penalty by its initial weight
    (Zou's adaptive lasso), shifting weight from spurious terms to toxic ones. Null labels are
    ignored. With a single grade, the model always predicts it; with none, it predicts grade 0.
    """
    labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    binary_labels = labels.withColumn("label", col("label") > 0)
    terms = _select_discriminative_terms(
        count_by_class(docs, binary_labels, _hash_to_buckets, 2 << TABLE_BITS),
        max_terms,
    )
    sample = ClassSample.draw(labels, max_examples)
    examples = sample.collect(
        docs,
        lambda texts: {"terms": _lookup_terms(texts, terms).to_arrow()},
        "terms array<int>",
    )
    targets = examples["label"].to_numpy()
    grades, ranks = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int32)
        return ToxicityModel(constant_grade, np.zeros(0), terms, np.zeros(len(terms)))
    sample_weights = 1 / sample.rates[np.searchsorted(sample.classes, targets)]
    features = Ragged.from_arrow(examples["terms"])
    initial_weights, _ = fit_cumulative_link(
        features, ranks, sample_weights, len(terms), penalty
    )
    penalties = penalty / (initial_weights + WEIGHT_FLOOR)
    weights, thresholds = fit_cumulative_link(
        features, ranks, sample_weights, len(terms), penalties
    )
    return ToxicityModel(grades, thresholds, terms, weights)


def fit_cumulative_link(
    features: Ragged,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
    penalty: float | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by penalized maximum likelihood (projected RMSProp)."""
    class_cdf = (
        np.cumsum(np.bincount(ranks, sample_weights))[:-1] / sample_weights.sum()
    )
    params = np.concatenate([np.zeros(n_features), np.log(class_cdf / (1 - class_cdf))])
    weights = params[:n_features]
    thresholds = params[n_features:]
    row_ids = features.owners
    sq_grad_sum = np.full(len(params), 1e-12)
    for step in range(STEPS):
        scores = features.holding(weights[features.values]).sums()
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = sigmoid(cutpoints[ranks + 1] - scores)
        lower = sigmoid(cutpoints[ranks] - scores)
        grad_scale = sample_weights / np.maximum(upper - lower, 1e-12)
        cutpoint_grad = np.bincount(
            ranks, grad_scale * lower * (1 - lower), len(cutpoints)
        )
        cutpoint_grad -= np.bincount(
            ranks + 1, grad_scale * upper * (1 - upper), len(cutpoints)
        )
        weight_grad = np.bincount(
            features.values, (sample_weights * (1 - upper - lower))[row_ids], n_features
        )
        gradient = np.concatenate([weight_grad + penalty, cutpoint_grad[1:-1]])
        sq_grad_sum = 0.9 * sq_grad_sum + np.square(gradient) + 1e-12
        params -= STEP_SIZE * (1 - step / STEPS) * gradient / np.sqrt(sq_grad_sum)
        np.maximum(weights, 0, out=weights)
        gaps = 1e-3 * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds


def _hash_terms(texts: pa.Array) -> Iterator[tuple[Ragged, Ragged]]:
    """Yield the hashes for both tables, first for whole words and then for each stem length."""
    words = Words.plain(texts)
    for terms in (words.hashes(), *map(words.stems, STEM_BYTES)):
        first = terms.values >> np.uint64(1)
        second = mix64(terms.values) | np.uint64(1 << 63)
        yield terms.holding(first), terms.holding(second)


def _hash_to_buckets(texts: pa.Array) -> Ragged:
    parts = [part for pair in _hash_terms(texts) for part in pair]
    return sorted_buckets(parts, TABLE_BITS + 1)


def _lookup_terms(texts: pa.Array, terms: np.ndarray) -> Ragged:
    """Map each occurrence with both buckets in the sorted ``terms`` to its first bucket's index."""
    vocab_mask = np.zeros(2 << TABLE_BITS, bool)
    vocab_mask[terms] = True

    def is_in_vocab(hashes: Ragged) -> np.ndarray:
        return vocab_mask[top_bits(hashes.values, TABLE_BITS + 1)]

    parts = [
        first.where(is_in_vocab(first) & is_in_vocab(second))
        for first, second in _hash_terms(texts)
    ]
    buckets = sorted_buckets(parts, TABLE_BITS + 1, MAX_MENTIONS)
    return buckets.holding(np.searchsorted(terms, buckets.values).astype(np.int32))


def _select_discriminative_terms(counts: np.ndarray, max_terms: int) -> np.ndarray:
    """Return the sorted buckets most strongly associated with toxic documents."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    (terms,) = np.nonzero(counts[1] / totals[1] > MIN_LIFT * counts[0] / totals[0])
    observed = counts[:, terms]
    expected = observed.sum(axis=0) * totals / totals.sum()
    llr = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    top_idx = np.argsort(-llr, kind="stable")[:max_terms]
    return np.sort(terms[top_idx[llr[top_idx] >= MIN_EVIDENCE]])
