"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. One linear classifier over byte n-grams predicts each bit, and
loss-weighted decoding picks the nearest codeword, so a few bit errors do not change the prediction.
Based on Dietterich and Bakiri (1995) and Escalera, Pujol and Radeva (2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderloom.llm.arrays import Ragged, sizes_to_offsets
from orderloom.llm.batches import CHUNK_BYTES, Columns, apply_text_udf
from orderloom.llm.training import ClassSample, fit_linear_svm
from orderloom.llm.words import concat_text_bytes

UNDETERMINED = "und"
FEATURE_BITS = 13
MAX_EXHAUSTIVE_CODE = 6
# Inverse temperature of the softmax that converts codeword distances to scores.
SHARPNESS = 3.0

LETTER_PATTERN = r"\pL"
SPACE = ord(" ")
# Translation table that maps non-letter ASCII bytes to spaces.
LETTERS_ONLY = bytes(
    b if bytes([b]).isalpha() or b > 127 else SPACE for b in range(256)
)
# Knuth's multiplicative hash constant for 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model with codewords, per-bit classifiers and per-language decoding weights."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def identify(self, text: Column | str, min_relative_gap: float = 0.05) -> Column:
        """Classify the full text as a struct of ``lang_pred``, ``score`` (0-1) and ``ambiguous``.

        A prediction is ambiguous when the relative gap between the two smallest codeword distances
        is below ``min_relative_gap``. Ties go to the language that sorts first. Returns ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        schema = "lang_pred string, score double, ambiguous boolean"
        return apply_text_udf(
            lambda texts: self._decode(texts, min_relative_gap), schema, text
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each row of bit margins against each codeword."""
        pos_weights = self.trust * (self.codewords > 0)
        neg_weights = self.trust * (self.codewords < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T

    def _decode(self, texts: pa.Array, min_relative_gap: float) -> Columns:
        is_scorable = _has_letter(texts) & bool(self.languages)
        predictions = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        ambiguous = np.zeros(len(texts), bool)
        if is_scorable.any():
            margins = _compute_margins(
                *_build_ngram_profiles(texts.filter(is_scorable)),
                self.weights,
                self.bias
            )
            distances = self.distances(margins)
            predictions[is_scorable] = np.array(self.languages, object)[
                distances.argmin(axis=1)
            ]
            distances.sort(axis=1)
            score[is_scorable] = 1 / np.exp(
                SHARPNESS * (distances[:, :1] - distances)
            ).sum(axis=1)
            ambiguous[is_scorable] = (
                distances[:, :1] > (1 - min_relative_gap) * distances[:, 1:2]
            ).any(axis=1)
        return {
            "lang_pred": predictions,
            "score": score.round(9),
            "ambiguous": ambiguous,
        }


def fit_language_model(
    docs: DataFrame, max_examples: int = 4000, cost: float = 1.0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of at most ``max_examples`` documents.

    The sample is stratified evenly by language; allow several hundred examples for each. Documents
    with no id, no language or no letters are ignored, and duplicates count once.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    schema = "usable boolean, columns array<int>, values array<float>"
    examples = ClassSample.draw(labels, max_examples).collect(
        docs, _featurize_texts, schema
    )
    examples = examples.filter(examples["usable"])
    languages, language_ids = np.unique(
        examples["label"].to_numpy(), return_inverse=True
    )
    columns, values = (
        Ragged.from_arrow(examples[name]) for name in ("columns", "values")
    )

    codewords = build_codebook(len(languages))
    targets = codewords[language_ids]
    weights, bias = fit_linear_svm(columns, values, targets, 1 << FEATURE_BITS, cost)
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        language_ids,
        targets * _compute_margins(columns, values, weights, bias) > 0,
    )
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(list(languages), codewords, decoding_weights, weights, bias)


def filter_identified_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, leaving other rows unchanged.

    A model with no languages cannot classify anything, so all texts containing a letter are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(LETTER_PATTERN))
    prediction = model.identify("text")
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )


def build_codebook(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, with any two differing in over half their positions.

    Uses an exhaustive code for a small number of languages and Hadamard matrix rows otherwise.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= MAX_EXHAUSTIVE_CODE:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & language_ids
        )
    return 1.0 - 2.0 * (bits & 1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, LETTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _build_ngram_profiles(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's hashed byte bigrams and trigrams, with their L2-normalised counts."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(b" " + data.translate(LETTERS_ONLY) + b" ", np.uint8)
    counts = np.zeros(len(texts) << FEATURE_BITS, np.int64)
    # N-grams use far more memory than the source text, so count very long texts in chunks.
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = letters[start : start + CHUNK_BYTES + 2]
        # Each n-gram is centred on a letter, so none extends into a neighbouring word or text.
        trigrams = (
            chunk[:-2].astype(np.uint32) << 16
            | chunk[1:-1].astype(np.uint32) << 8
            | chunk[2:]
        )
        trigrams = Ragged(trigrams, (offsets - start).clip(0, len(trigrams)))
        trigrams = trigrams.where(chunk[1:-1] != SPACE)
        row_offsets = trigrams.owners << FEATURE_BITS
        for ngrams in (trigrams.values, trigrams.values >> 8):
            np.add.at(
                counts,
                row_offsets | (ngrams * HASH_MULTIPLIER) >> (32 - FEATURE_BITS),
                1,
            )
    nonzero_idx = np.flatnonzero(counts > 0)
    row_ids = nonzero_idx >> FEATURE_BITS
    bounds = sizes_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    values = counts[nonzero_idx].astype(np.float32)
    values /= np.sqrt(Ragged(np.square(values), bounds).sums())[row_ids]
    columns = (nonzero_idx & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return Ragged(columns, bounds), Ragged(values, bounds)


def _featurize_texts(texts: pa.Array) -> Columns:
    columns, values = (part.to_arrow() for part in _build_ngram_profiles(texts))
    return {"usable": _has_letter(texts), "columns": columns, "values": values}


def _compute_margins(
    columns: Ragged, values: Ragged, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    products = [
        values[row] @ weights.take(columns[row], axis=0) for row in range(len(columns))
    ]
    return np.reshape(products, (len(columns), len(bias))) + bias
