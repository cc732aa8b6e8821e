"""Benchmark decontamination by latent semantic retrieval.

1. Split the corpus and benchmark into overlapping passages of word unigrams and bigrams, weighted
   by inverse document frequency (IDF) over the whole corpus.
2. Fit a latent space to the benchmark passages and similar corpus passages with a randomised SVD
   (Halko, Martinsson and Tropp, 2011), computing the matrix products in Spark.
3. Search every corpus passage against the benchmark by cosine similarity in that space.
4. Also look up exact n-gram matches between documents and items. Cosine search can miss these:
   passage boundaries split short quotes, and frequently quoted words get low IDF weights.
5. Confirm a candidate as a leak if it contains enough of the item's words in order. A lower
   threshold applies when the item's answer is also present, which catches looser paraphrases.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    top_bits,
    normalize_rows,
)
from orderloom.llm.batches import Columns, map_chunks, sum_over_chunks
from orderloom.llm.training import sample_texts
from orderloom.llm.words import Words, hash_ngrams
from orderloom.sources.staging import release, releasing_shuffles, stage

PASSAGE_WORDS = 16
STRIDE = 8
# Terms are hashed to this many bits. Term 0 is used for padding and has zero weight.
TERM_BITS = 20
# Terms beyond this limit share columns, which bounds the size of the latent basis.
MAX_COLUMNS = 1 << 15
OVERSAMPLING = 16
POWER_PASSES = 2
MATRIX_ROWS_PER_TASK = 8192
PASSAGES_PER_STEP = 1024
# Number of trailing words used as a fallback when a benchmark item has no answer.
CLOSING_WORDS = 4


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    Overlap is the fraction of an item's words in its longest common subsequence with the text
    window around a candidate. Matches of fewer than ``min_words`` words may be coincidental and
    never count, while ``quote_words`` consecutive words always count, regardless of item length.
    An exact n-gram match of either length is a candidate regardless of cosine similarity.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 8
    quote_words: int = 13

    @property
    def run_words(self) -> int:
        """N-gram length for exact-match candidates, using the lower limit to cover short items."""
        return min(self.min_words, self.quote_words)


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer: str | None = None,
    rank: int = 192,
    max_fit_docs: int = 2000,
    shard_bytes: int = 256 << 10,
    shards_per_scan: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``overlap`` and ``has_answer`` for each document-item leak.

    Matching ignores case and ASCII punctuation. Null or empty texts on either side never match,
    nor do items shorter than ``rule.min_words``. Documents with a null id are skipped. Duplicate
    rows count once, and distinct items with identical text are reported separately.

    Args:
        benchmark: Items with ``item_id``, ``text`` and, optionally, the column named by ``answer``.
        max_fit_docs: Maximum number of documents sampled to fit the latent space. Term weights and
            the search cover all documents.
        shard_bytes: Approximate text size of each benchmark shard. Each shard has its own latent
            space, which takes up to about 35 MB at the default size and rank.
        shards_per_scan: Number of shards a task holds in memory and searches in one corpus scan.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    answer_col = (col(answer) if answer else lit(None)).cast("string").alias("answer")
    items = benchmark.select("item_id", col("text").cast("string"), answer_col)
    items = items.where(col("text").isNotNull())
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {id_type}, overlap double, has_answer boolean"
    with releasing_shuffles(docs.sparkSession):
        items = stage(items.distinct())
        (n_bytes,) = items.agg(
            F.sum(octet_length(concat_ws("", "text", "answer")))
        ).first()
        n_shards = math.ceil((n_bytes or 1) / shard_bytes)
        weights = compute_idf_weights(texts)
        sample = stage(sample_texts(texts, max_fit_docs))
        shard_id = pmod(xxhash64(*items.columns), lit(n_shards))
        shards = [items.where(shard_id == i) for i in range(n_shards)]
        leak_dfs = []
        for offset in range(0, n_shards, shards_per_scan):
            scan_shards = shards[offset : offset + shards_per_scan]
            indexes = [
                _build_index(shard, sample, weights, rank, rule)
                for shard in scan_shards
            ]
            leak_dfs.append(
                stage(
                    map_chunks(texts, partial(_search_indexes, indexes, rule), schema)
                )
            )
        release(items, sample)
    max_exprs = (F.max(name).alias(name) for name in ("overlap", "has_answer"))
    return (
        reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "item_id").agg(*max_exprs)
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove documents listed in ``leaks``, leaving the remaining rows unchanged."""
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").to(docs.schema)


def compute_idf_weights(texts: DataFrame) -> np.ndarray:
    """Compute passage-level IDF weights from term counts across all texts."""

    def accumulate_counts(counts: np.ndarray, piece: pa.RecordBatch) -> None:
        words = Words.plain(piece["text"]).hashes()
        for terms in _hash_terms(np.insert(words.values, words.bounds[1:], 0)):
            np.add.at(counts, terms, 1)

    counts = sum_over_chunks(texts.select("text"), accumulate_counts, (1 << TERM_BITS,))
    weights = np.log1p((counts[1:].sum() / (2 * PASSAGE_WORDS) + 1) / (counts + 1))
    weights[0] = 0
    return weights.astype(np.float32)


def randomised_svd(matrix: DataFrame, n_columns: int, rank: int) -> np.ndarray:
    """Return the top right singular vectors of a sparse matrix of ``columns``/``values`` rows."""
    shape = n_columns, min(rank + OVERSAMPLING, n_columns)
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)

    def accumulate_product(product: np.ndarray, piece: pa.RecordBatch) -> None:
        columns, values = (
            Ragged.from_arrow(piece[name]) for name in ("columns", "values")
        )
        active_columns, local_columns = np.unique(columns.values, return_inverse=True)
        rows = np.zeros((len(columns), len(active_columns)), np.float32)
        np.add.at(rows, (columns.owners, local_columns), values.values)
        product[active_columns] += rows.T @ (rows @ basis[active_columns])

    for _ in range(POWER_PASSES):
        basis, _, _ = np.linalg.svd(
            sum_over_chunks(matrix, accumulate_product, shape, np.float32),
            full_matrices=False,
        )
    return np.ascontiguousarray(basis[:, :rank])


def lcs_length(left: list, right: list) -> int:
    """Return the length of the longest common subsequence using a bit-parallel algorithm."""
    word_masks = {}
    for position, word in enumerate(left):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := unmatched & word_masks.get(word, 0):
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


@dataclass(frozen=True)
class _Passages:
    """Sliding-window passages, each with its source row, word offset and distinct terms."""

    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "_Passages":
        counts = np.maximum(words.sizes - PASSAGE_WORDS + STRIDE - 1, 0) // STRIDE + 1
        rows = np.repeat(np.arange(len(words)), counts)
        starts = STRIDE * concat_ranges(0, counts)
        padded = np.insert(words.values, np.repeat(words.bounds[1:], PASSAGE_WORDS), 0)
        unigrams, bigrams = _hash_terms(
            np.append(padded, np.zeros(PASSAGE_WORDS, np.uint64))
        )
        offsets = sizes_to_offsets(words.sizes + PASSAGE_WORDS)[rows] + starts
        unigrams = sliding_window_view(unigrams, PASSAGE_WORDS)[offsets]
        terms = np.hstack(
            [unigrams, sliding_window_view(bigrams, PASSAGE_WORDS - 1)[offsets]]
        )
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(rows, starts, terms)


@dataclass(frozen=True)
class _Vocabulary:
    """IDF weight and column index of each term. Terms not in the benchmark map to column 0."""

    weights: np.ndarray
    columns: np.ndarray
    min_cosine: float

    def vectors(self, passages: _Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices of passages that could match, with their unit vectors' columns and values.

        Terms not in the benchmark are dropped. The remaining norm is an upper bound on cosine
        similarity with any benchmark passage, so passages whose norm is too low are pruned.
        """
        weights = self.weights.take(passages.terms)
        columns = self.columns.take(passages.terms)
        values = normalize_rows(weights) * (columns > 0)
        eligible = np.flatnonzero(
            np.einsum("ij,ij->i", values, values) >= self.min_cosine**2
        )
        return eligible, columns[eligible], values[eligible]

    def matrix_rows(self, piece: pa.RecordBatch) -> Columns:
        passages = _Passages.of(Words.plain(piece["text"]).hashes())
        eligible, columns, values = self.vectors(passages)
        in_vocab = columns > 0
        offsets = sizes_to_offsets(in_vocab.sum(axis=1))
        return {
            "in_corpus": piece["in_corpus"].take(passages.rows[eligible]),
            "columns": Ragged(columns[in_vocab], offsets).to_arrow(),
            "values": Ragged(values[in_vocab], offsets).to_arrow(),
        }


@dataclass(frozen=True)
class _Quotes:
    """Exact-match index of sorted n-gram hashes, each with its item and passage offset.

    ``buckets`` is a bitmap of hash prefixes that lets most non-matching n-grams skip the search.
    """

    hashes: np.ndarray
    places: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, ngrams: Ragged) -> "_Quotes":
        starts = concat_ranges(0, ngrams.sizes) // STRIDE * STRIDE
        rows = np.unique(
            np.column_stack([ngrams.values.view(np.int64), ngrams.owners, starts]),
            axis=0,
        )
        buckets = np.zeros(1 << TERM_BITS, bool)
        buckets[top_bits(ngrams.values, TERM_BITS)] = True
        return cls(rows[:, 0].copy(), rows[:, 1:].copy(), buckets)

    def candidates(self, ngrams: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (document row, item index, word offset to within a stride) for n-gram matches."""
        positions = np.flatnonzero(self.buckets[top_bits(ngrams.values, TERM_BITS)])
        hashes = ngrams.values[positions].view(np.int64)
        match_starts, match_ends = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        rows = np.searchsorted(ngrams.bounds, positions, "right") - 1
        starts = (positions - ngrams.bounds[rows]) // STRIDE * STRIDE
        hits = np.column_stack([rows, starts, match_starts, match_ends])[
            match_starts < match_ends
        ]
        for row, start, match_start, match_end in np.unique(hits, axis=0).tolist():
            for item, item_start in self.places[match_start:match_end].tolist():
                yield row, item, start - item_start


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark shard, storing passages as unit vectors in latent space."""

    item_ids: pa.Array
    items: Ragged
    answers: Ragged
    passages: _Passages
    vocabulary: _Vocabulary
    basis: np.ndarray
    latent: np.ndarray
    quotes: _Quotes
    rule: LeakRule

    def search(
        self, doc_ids: pa.Array, words: Ragged, passages: _Passages, ngrams: Ragged
    ) -> pa.RecordBatch:
        leaks = [
            (row, item, *evidence)
            for row, item, start in {
                *self._candidates(passages),
                *self.quotes.candidates(ngrams),
            }
            if (evidence := self._confirm(words[row], item, start))
        ]
        rows, items, overlap, has_answer = np.array(leaks, float).reshape(-1, 4).T
        ids = doc_ids.take(rows.astype(int)), self.item_ids.take(items.astype(int))
        names = ["doc_id", "item_id", "overlap", "has_answer"]
        return pa.record_batch([*ids, overlap, has_answer > 0], names)

    def _candidates(self, passages: _Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (document row, item index, item's estimated word offset) for cosine matches."""
        eligible, columns, values = self.vocabulary.vectors(passages)
        # The latent space ignores out-of-vocabulary terms, so raise the threshold to compensate.
        thresholds = self.rule.min_cosine / np.linalg.norm(values, axis=1)
        for offset in range(0, len(eligible), PASSAGES_PER_STEP):
            batch = slice(offset, offset + PASSAGES_PER_STEP)
            cosines = (
                _project_to_latent(columns[batch], values[batch], self.basis)
                @ self.latent.T
            )
            hits = np.flatnonzero(cosines >= thresholds[batch, None])
            corpus_idx = eligible[batch][hits // len(self.latent)]
            benchmark_idx = hits % len(self.latent)
            starts = passages.starts[corpus_idx] - self.passages.starts[benchmark_idx]
            yield from zip(
                passages.rows[corpus_idx], self.passages.rows[benchmark_idx], starts
            )

    def _confirm(
        self, doc_words: np.ndarray, item: int, start: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the candidate is a leak, otherwise ``None``."""
        item_words = self.items[item].tolist()
        answer = self.answers[item].tolist() or item_words[-CLOSING_WORDS:]
        margin = STRIDE + len(item_words) // 4
        window = doc_words[
            max(start - margin, 0) : start + len(item_words) + len(answer) + margin
        ].tolist()
        n_matched = lcs_length(item_words, window)
        if n_matched < self.rule.min_words:
            return None
        overlap = n_matched / len(item_words)
        quote_len = self.rule.quote_words
        has_answer = tuple(answer) in _ngram_set(window, len(answer))
        threshold = (
            self.rule.min_overlap_with_answer if has_answer else self.rule.min_overlap
        )
        if overlap >= threshold or _ngram_set(item_words, quote_len) & _ngram_set(
            window, quote_len
        ):
            return overlap, has_answer
        return None


def _search_indexes(
    indexes: list[_BenchmarkIndex], rule: LeakRule, piece: pa.RecordBatch
) -> Columns:
    """Find leaks in a batch, computing passages and n-grams once for all ``indexes``."""
    doc_ids = piece["doc_id"]
    words = Words.plain(piece["text"]).hashes()
    passages = _Passages.of(words)
    ngrams = hash_ngrams(words, rule.run_words)
    leaks = pa.concat_batches(
        [index.search(doc_ids, words, passages, ngrams) for index in indexes]
    )
    return dict(zip(leaks.column_names, leaks.columns))


def _build_index(
    shard: DataFrame, sample: DataFrame, weights: np.ndarray, rank: int, rule: LeakRule
) -> _BenchmarkIndex:
    item_ids, texts, answers = (
        column.combine_chunks() for column in shard.toArrow().columns
    )
    items = Words.plain(texts).hashes()
    answers = Words.plain(answers).hashes()
    passages = _Passages.of(items)
    terms = np.unique(passages.terms[passages.terms > 0])
    columns = np.zeros(1 << TERM_BITS, np.int32)
    columns[terms] = np.arange(len(terms)) % MAX_COLUMNS + 1
    vocabulary = _Vocabulary(weights, columns, rule.min_cosine)
    basis = _fit_latent_basis(shard, sample, vocabulary, rank)
    eligible, *vectors = vocabulary.vectors(passages)
    latent = np.zeros((len(passages.rows), basis.shape[1]), np.float32)
    latent[eligible] = _project_to_latent(*vectors, basis)
    quotes = _Quotes.of(hash_ngrams(items, rule.run_words))
    return _BenchmarkIndex(
        item_ids, items, answers, passages, vocabulary, basis, latent, quotes, rule
    )


def _fit_latent_basis(
    shard: DataFrame, sample: DataFrame, vocabulary: _Vocabulary, rank: int
) -> np.ndarray:
    """Fit an SVD basis to benchmark and corpus passages, weighted so the corpus never dominates."""
    texts = shard.select("text", lit(False).alias("in_corpus"))
    texts = texts.union(sample.select("text", lit(True)))
    schema = "in_corpus boolean, columns array<int>, values array<float>"
    rows = stage(map_chunks(texts, vocabulary.matrix_rows, schema))
    n_rows, n_corpus = rows.agg(count("*"), count_if("in_corpus")).first()
    corpus_weight = math.sqrt(min((n_rows - n_corpus) / max(n_corpus, 1), 1))
    scale = when(col("in_corpus"), corpus_weight).otherwise(1.0).cast("float")
    matrix = rows.withColumn("values", transform("values", lambda value: value * scale))
    # Each task returns a product as large as the basis, so use large partitions to amortise it.
    matrix = matrix.repartition(n_rows // MATRIX_ROWS_PER_TASK + 2)
    basis = randomised_svd(matrix, int(vocabulary.columns.max()) + 1, rank)
    release(rows)
    return basis


def _project_to_latent(
    columns: np.ndarray, values: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Project sparse vectors into the latent space and L2-normalise them."""
    latent = np.zeros((len(columns), basis.shape[1]), np.float32)
    for column, value in zip(columns.T, values.T):
        rows = np.flatnonzero(column)
        latent[rows] += value[rows, None] * basis[column[rows]]
    return normalize_rows(latent)


def _ngram_set(words: list, n: int) -> set[tuple]:
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def _hash_terms(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map word hashes to unigram and bigram term ids. A hash of 0 marks a separator or padding."""
    bigrams = mix64(mix64(words[:-1]) + words[1:]) * (
        (words[:-1] > 0) & (words[1:] > 0)
    )
    return top_bits(words, TERM_BITS).astype(np.int32), top_bits(
        bigrams, TERM_BITS
    ).astype(np.int32)
