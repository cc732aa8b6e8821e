"""Detect credentials using regex patterns and token randomness scores.

Two character-level Markov models are trained on labelled samples: one for random strings and one
for ordinary words and identifiers. A long token whose log-likelihood ratio favours the random model
is flagged as a secret even if it matches no known pattern.
"""

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length

from orderloom.llm.arrays import Ragged, sizes_to_offsets
from orderloom.llm.batches import Columns, map_chunks, apply_text_udf, sum_over_chunks
from orderloom.llm.training import sample_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# Maps each kind to a regex that captures the secret and the secret's minimum length.
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]{14,})"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
PLAIN_WORD_PATTERN = re.compile(r"\b[A-Za-z]{2,40}\b")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Symbol 0 represents both the start of a token and any character outside the alphabet.
N_SYMBOLS = len(ALPHABET) + 1
SYMBOLS = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))
# Common key alphabets: hex, base32, base36, base62 and base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
TIMESTAMP_FORMATS = ("%Y-%m-%dT%H-%M-%S", "%Y/%m/%d/%H", "%Y_%m_%d_%H%M%S")
# Pseudo-count weight used to smooth each context toward the next lower-order estimate.
BACKOFF = 10.0
# Interpolation weight of the character-class model, which keeps out-of-vocabulary words from
# being scored as random.
CLASS_SHARE = 0.5


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector using per-trigram log-likelihood ratios of random versus ordinary tokens."""

    log_ratios: np.ndarray

    def scan(
        self,
        text: Column | str,
        min_ratio: float = 10.0,
        mask: str = "[SECRET]",
        with_names: bool = False,
    ) -> Column:
        """Return a struct of secret ``spans`` and ``redacted`` text, with ``mask`` replacing them.

        Each span has a ``kind`` and 0-based ``start`` and exclusive ``end`` offsets in code points.
        It covers only the secret value, not the variable name. Spans are sorted by start, then by
        ``KINDS`` order, and different kinds may overlap. A ``random`` span is a token of at least
        16 characters, not covered by another span, with a log-likelihood ratio of at least
        ``min_ratio``. Null and empty texts have no spans. ``redacted`` is null if there are none.

        If ``with_names`` is set, an ``assign`` span covers the whole match, from the variable name
        (such as ``token``) to the end of the secret. ``redacted`` always preserves the name.
        """
        schema = (
            "spans array<struct<kind: string, start: long, end: long>>, redacted string"
        )
        return apply_text_udf(
            lambda texts: self._scan(texts, min_ratio, mask, with_names), schema, text
        )

    def ratios(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio. Positive values favour the random model."""
        transitions = _encode_transitions(tokens)
        return transitions.holding(self.log_ratios[transitions.values]).sums()

    def _scan(
        self, column: pa.Array, min_ratio: float, mask: str, with_names: bool
    ) -> Columns:
        column = column.fill_null("")
        texts = column.to_pylist()
        findings = [[] for _ in texts]
        for kind, (pattern, min_length) in PATTERNS.items():
            # Prefilter with Arrow's regex engine, which is much faster but returns no offsets.
            for row in np.flatnonzero(
                pc.match_substring_regex(column, pattern.pattern)
            ):
                matches = (
                    m for m in pattern.finditer(texts[row]) if len(m[1]) >= min_length
                )
                findings[row] += [(kind, match) for match in matches]
        tokens = [
            (row, match)
            for row, text in enumerate(texts)
            for match in TOKEN_PATTERN.finditer(text)
        ]
        for index in np.flatnonzero(
            self.ratios([match[0] for _, match in tokens]) >= min_ratio
        ):
            row, match = tokens[index]
            findings[row].append(("random", match))
        spans = [
            _sort_and_prune_spans(
                [(kind, *_secret_span(m)) for kind, m in row_findings]
            )
            for row_findings in findings
        ]
        redacted = [
            _redact(text, row_spans, mask) if row_spans else None
            for text, row_spans in zip(texts, spans)
        ]
        if with_names:
            spans = [
                _sort_and_prune_spans([(kind, *m.span()) for kind, m in row_findings])
                for row_findings in findings
            ]
        return {"spans": spans, "redacted": redacted}


def fit_secret_scanner(samples: DataFrame) -> SecretScanner:
    """Train on all ``text`` tokens (one per row) and their ``is_random`` labels, skipping nulls.

    If either class has no samples, the scanner falls back to regex matching only.
    """

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        transitions = _encode_transitions(batch["text"].to_pylist())
        np.add.at(
            counts,
            (
                np.repeat(batch["label"].to_numpy(), transitions.sizes),
                transitions.values,
            ),
            1,
        )

    labelled = samples.select(
        "text", col("is_random").cast("int").alias("label")
    ).dropna()
    ordinary_counts, random_counts = sum_over_chunks(
        labelled, update_counts, (2, N_SYMBOLS**3)
    )
    if not (ordinary_counts.any() and random_counts.any()):
        return SecretScanner(np.zeros(N_SYMBOLS**3, np.float32))
    return SecretScanner(
        np.log(
            _fit_markov_model(random_counts) / _fit_markov_model(ordinary_counts)
        ).astype(np.float32)
    )


def samples_from_corpus(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate labelled tokens from at most ``max_documents`` texts of an unlabelled corpus.

    Corpus words, identifiers built from them, timestamps and repeated characters are labelled
    ordinary. Access keys and hex strings in the corpus, and strings generated from common key
    alphabets, are labelled random.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            row
            for text in batch["text"].to_pylist()
            for row in _generate_labelled_tokens(text or "")
        ]
        return {"text": [row[0] for row in rows], "is_random": [row[1] for row in rows]}

    return map_chunks(
        sample_texts(docs, max_documents), label_batch, "text string, is_random boolean"
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, length_col: str = "n_chars"
) -> DataFrame:
    """Return all rows of ``docs`` with secrets masked in the ``text`` column.

    If ``length_col`` exists, it is recomputed for redacted rows. Rows without secrets, including
    those with null text, are unchanged.
    """
    redacted = scanner.scan("text")["redacted"]
    updates = {"text": redacted, length_col: length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _generate_labelled_tokens(text: str) -> Iterator[tuple[str, bool]]:
    rng = random.Random(text)
    for kind in ("access", "hex"):
        yield from (
            (key, True) for key in PATTERNS[kind][0].findall(text) if not key.isdigit()
        )
    for alphabet in KEY_ALPHABETS:
        yield "".join(rng.choices(alphabet, k=rng.randint(16, 48))), True
    words = [
        word
        for word in dict.fromkeys(PLAIN_WORD_PATTERN.findall(text))
        if word[:4] != "AKIA"
    ]
    yield from ((word, False) for word in words)
    for _ in range(min(len(words), 4)):
        parts = [word.lower() for word in rng.choices(words, k=rng.randint(2, 5))]
        parts += [str(rng.randint(0, 2100))] * rng.randint(0, 1)
        camel_case = parts[0] + "".join(map(str.title, parts[1:]))
        identifiers = [
            camel_case,
            "_".join(parts).upper(),
            *(sep.join(parts) for sep in "_-/"),
        ]
        yield from ((identifier, False) for identifier in identifiers)
    timestamp = datetime.fromtimestamp(rng.getrandbits(31), UTC)
    yield timestamp.strftime(rng.choice(TIMESTAMP_FORMATS)), False
    yield rng.choice(ALPHABET) * 16, False


def _encode_transitions(tokens: list[str]) -> Ragged:
    """Encode each character of each token, with the two preceding symbols, as a trigram index."""
    padded = "".join(f"  {token}" for token in tokens).encode("ascii", "replace")
    symbols = np.frombuffer(padded.translate(SYMBOLS), np.uint8).astype(np.int64)
    trigrams = (symbols[:-2] * N_SYMBOLS + symbols[1:-1]) * N_SYMBOLS + symbols[2:]
    sizes = np.array([len(token) for token in tokens], np.int64)
    offsets = sizes_to_offsets(sizes + 2)
    return Ragged(trigrams, offsets).slices(offsets[:-1], sizes)


def _fit_markov_model(counts: np.ndarray) -> np.ndarray:
    """Return smoothed second-order transition probabilities in the same layout as ``counts``."""
    trigrams = counts.reshape((N_SYMBOLS,) * 3)
    bigrams = trigrams.sum(axis=0)
    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for ngram_counts in (bigrams.sum(axis=0), bigrams, trigrams):
        probs = (ngram_counts + BACKOFF * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + BACKOFF
        )

    class_sizes = np.array([1, *map(len, CHARACTER_CLASSES)])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_bigrams = membership.T @ bigrams @ membership + 1
    class_probs = (
        membership
        @ (class_bigrams / class_bigrams.sum(axis=1, keepdims=True) / class_sizes)
        @ membership.T
    )
    return ((1 - CLASS_SHARE) * probs + CLASS_SHARE * class_probs).ravel()


def _secret_span(match: re.Match) -> tuple[int, int]:
    """Return the secret's offsets: the capture group if there is one, otherwise the whole match."""
    return match.span(match.lastindex or 0)


def _sort_and_prune_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Sort spans and drop ``random`` spans that are fully covered by another span."""
    sorted_spans, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != "random" or end > max_end:
            sorted_spans.append((kind, start, end))
        max_end = max(max_end, end)
    return sorted_spans


def _redact(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    segments, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not segments:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return mask.join([*segments, text[max_end:]])
