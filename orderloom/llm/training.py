"""Shared classifier training utilities: bounded sampling, per-class counts and an SVM solver."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, map_from_arrays, pmod, xxhash64

from orderloom.llm.arrays import Ragged
from orderloom.llm.batches import Columns, apply_text_udf, sum_over_chunks

MAX_CLASSES = 1024
# Broadcast up to this many labels (16 bytes each); larger label sets use a shuffle join.
MAX_BROADCAST_LABELS = 1_000_000


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a value in [0, 1) that is deterministic across reruns and retries."""
    return pmod(xxhash64(*columns), lit(1 << 52)) / (1 << 52)


def sample_texts(docs: DataFrame, max_documents: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` for up to ``max_documents`` documents, sampled by ID hash."""
    ids = docs.select("doc_id", lit(0).alias("label"))
    return ClassSample.draw(ids, max_documents).with_texts(docs).drop("label")


@dataclass(frozen=True)
class ClassSample:
    """A bounded stratified sample of labelled IDs, as balanced as the class sizes allow."""

    ids: DataFrame
    classes: list
    rates: np.ndarray

    @classmethod
    def draw(cls, labels: DataFrame, max_examples: int) -> "ClassSample":
        """Sample from ``doc_id`` and ``label`` rows, skipping rows where either is null."""
        labels = labels.select("doc_id", "label").dropna()
        counts = dict(labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
        if len(counts) > MAX_CLASSES:
            raise ValueError(
                f"The labels have more than {MAX_CLASSES} different values"
            )
        if not counts:
            return cls(labels, [], np.zeros(0))
        rates, remaining = {}, max_examples
        for label in sorted(counts, key=lambda label: (counts[label], label)):
            quota = min(counts[label], remaining / (len(counts) - len(rates)))
            rates[label] = quota / counts[label]
            remaining -= quota
        rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[
            col("label")
        ]
        sample_key = uniform("doc_id") / rate
        ids = (
            labels.where(sample_key < 1)
            .orderBy(sample_key, "doc_id", "label")
            .limit(max_examples)
        )
        return cls(
            ids, sorted(rates), np.array([rates[label] for label in sorted(rates)])
        )

    def with_texts(self, docs: DataFrame) -> DataFrame:
        """Join the sample to ``docs``, keeping one text per ID if ``docs`` has duplicates."""
        joined = docs.select("doc_id", "text").join(broadcast(self.ids), "doc_id")
        return joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def collect(
        self, docs: DataFrame, featurize: Callable[[pa.Array], Columns], schema: str
    ) -> pa.Table:
        """Compute features on executors and collect them with ``label`` in deterministic order."""
        features = apply_text_udf(featurize, schema, "text").alias("row")
        examples = self.with_texts(docs).select("doc_id", "label", features)
        table = examples.select("doc_id", "label", "row.*").toArrow()
        return table.sort_by([("doc_id", "ascending"), ("label", "ascending")])


def count_by_class(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], Ragged],
    n_features: int,
) -> np.ndarray:
    """Count each feature's document frequency for labels 0 and 1 over all labelled documents."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        features = featurize(batch["text"])
        flat_idx = (
            np.repeat(batch["label"].to_numpy(), features.sizes) * n_features
            + features.values
        )
        np.add.at(counts.ravel(), flat_idx, 1)

    labels = labels.select("doc_id", col("label").cast("long")).dropna()
    if labels.count() <= MAX_BROADCAST_LABELS:
        labels = broadcast(labels)
    return sum_over_chunks(
        docs.select("doc_id", "text").join(labels, "doc_id"),
        update_counts,
        (2, n_features),
    )


def fit_linear_svm(
    feature_indices: Ragged,
    feature_values: Ragged,
    targets: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one hinge-loss linear SVM per column of ``targets`` and return the weights and biases.

    Uses dual coordinate descent with shrinking, following Hsieh et al., "A Dual Coordinate Descent
    Method for Large-scale Linear SVM" (2008). Stops when a full pass over the examples finds no
    projected gradient above ``tolerance``.
    """
    weights = np.zeros((n_features, targets.shape[1]))
    bias = np.zeros(targets.shape[1])
    duals = np.zeros(targets.shape)
    hessian_diag = feature_values.holding(np.square(feature_values.values)).sums() + 1.0
    rng = np.random.default_rng(0)

    def update_dual(row: int) -> bool:
        indices = feature_indices[row]
        x = feature_values[row]
        y = targets[row]
        dual = duals[row]
        gradient = y * (x @ weights.take(indices, axis=0) + bias) - 1
        can_update = np.where(gradient > 0, dual > 0, dual < cost)
        if not (can_update & (np.abs(gradient) > tolerance)).any():
            return False
        new_dual = np.clip(dual - gradient / hessian_diag[row], 0, cost)
        step = (new_dual - dual) * y
        duals[row] = new_dual
        weights[indices] += np.outer(x, step)
        bias[:] += step
        return True

    while active := [row for row in rng.permutation(len(targets)) if update_dual(row)]:
        while active:
            active = [row for row in rng.permutation(active) if update_dual(row)]
    return weights, bias
