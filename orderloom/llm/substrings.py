"""Substring deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference corpus is all documents with a lower ID, split into overlapping blocks.

1. Index every window of every block by hash, in shards of bounded size. A window that also occurs
   in an earlier document produces a reference to that document's block.
2. Extract the referenced blocks and join them to the documents that reference them.
3. Greedily factorize each document against its blocks. A factor may start inside the previous one,
   so matches that cross a factor boundary are not missed. Long factors become duplicate spans.

Each task resolves duplicates locally first and shuffles each distinct window only once, so a
passage shared by most documents does not skew a shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
)

from orderloom.distributed.joins import salted_join
from orderloom.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    mix64,
    is_run_start,
    concat_ranges,
    top_bits,
)
from orderloom.llm.batches import Columns, map_groups, map_chunks, iter_chunk_slices
from orderloom.llm.words import Words, hash_ngrams
from orderloom.sources.staging import release, releasing_shuffles, stage

INDEX_CHUNK_BYTES = 4 << 20
# The index is larger than the text, so it is built and released in this many hash partitions.
INDEX_PARTS = 2
ENTRY_TYPES = {"hashes": np.uint64, "doc_ids": np.int64, "blocks": np.int32}
BLOCK_REF_DTYPE = np.dtype(
    [("doc_id", np.int64), ("source_id", np.int64), ("block", np.int32)]
)
RESULT_SCHEMA = """doc_id long, n_words long, n_removed long,
    spans array<struct<start: long, end: long, source_id: long>>, text string"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    block_windows: int = 128,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove passages that also occur in a document with a lower ID.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a lower ID, even if they are removed there too. Words are compared exactly, ignoring the
    whitespace between them. Repeats within a single document are retained, as is the whitespace in
    the remaining text.

    Null text is treated as empty, and rows with a null ID are dropped. Rows that share an ID each
    produce a result and are not deduplicated against each other.

    Args:
        block_windows: Number of windows that start in each reference block.
        shard_bytes: Bytes of input text per index shard. A task needs about ten times this much
            memory.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the remaining ``text`` for each row.
        Each span has zero-based, end-exclusive word offsets and the ``source_id`` of a document
        that contains the start of the span.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text).where(
        col("doc_id").isNotNull()
    )
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    matcher = _SubstringMatcher(
        min_words, block_windows, math.ceil((n_bytes or 1) / shard_bytes)
    )
    with releasing_shuffles(docs.sparkSession):
        parts = [
            stage(_find_block_refs(texts, matcher, part)) for part in range(INDEX_PARTS)
        ]
        block_refs = stage(reduce(DataFrame.union, parts).distinct())
        blocks = stage(_extract_referenced_blocks(texts, block_refs, matcher))
        ref_blocks = salted_join(
            block_refs, blocks, ["source_id", "block"], scatter_by="doc_id"
        )
        sorted_blocks = sort_array(collect_list(struct("source_id", "block", "text")))
        blocks_by_doc = stage(
            ref_blocks.groupBy("doc_id").agg(sorted_blocks.alias("cited"))
        )
        release(*parts, block_refs, blocks)
    return map_chunks(
        texts.join(blocks_by_doc, "doc_id", "left"), matcher.parse, RESULT_SCHEMA
    )


def greedy_factors(
    words: np.ndarray,
    windows: np.ndarray,
    blocks: Ragged,
    block_windows: Ragged,
    min_words: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, block)`` for each factor of at least ``min_words`` found in ``blocks``.

    Window hashes only identify candidate start positions; each match is verified word by word.
    """
    order = np.argsort(block_windows.values, kind="stable")
    entries = order.take(
        np.searchsorted(block_windows.values[order], windows), mode="clip"
    )
    starts = np.flatnonzero(block_windows.values[entries] == windows)
    block_ids, position = block_windows.owners, 0
    while (next_idx := starts.searchsorted(position)) < len(starts):
        start = int(starts[next_idx])
        block = block_ids[entries[start]]
        ref_words = blocks[block][entries[start] - block_windows.bounds[block] :][
            : len(words) - start
        ]
        mismatches = ref_words != words[start : start + len(ref_words)]
        length = int(mismatches.argmax()) if mismatches.any() else len(ref_words)
        if length >= min_words:
            yield start, start + length, block
        # Resume at the first window that extends past the end of this factor.
        position = start + max(length - min_words, 0) + 1


@dataclass(frozen=True)
class _SubstringMatcher:
    """Executor-side logic for indexing windows, extracting blocks and factorizing texts."""

    min_words: int
    block_windows: int
    n_shards: int

    def index(self, batch: pa.RecordBatch, part: int) -> Columns:
        """Pack one index partition's distinct windows and batch-local block references by shard."""
        chunks = [
            self._entries(batch[rows], part)
            for rows in iter_chunk_slices(batch["text"])
        ]
        entries = [np.concatenate(column) for column in zip(*chunks)]
        duplicate_idx, refs = _resolve_duplicate_hashes(*entries)
        deduped = {
            name: np.delete(values, duplicate_idx)
            for name, values in zip(ENTRY_TYPES, entries)
        }
        hash_shards = self._shards(deduped["hashes"])
        ref_shards = self._citing_shards(refs)
        shards = np.union1d(hash_shards, ref_shards)
        return _pack_shards(shards, hash_shards, **deduped) | _pack_shards(
            shards, ref_shards, citations=refs
        )

    def look_up(self, shard: pa.Table) -> Columns:
        """Resolve an index shard's block references and reshard them by referencing document."""
        _, new_refs = _resolve_duplicate_hashes(
            *(_unpack_column(shard[name], dtype) for name, dtype in ENTRY_TYPES.items())
        )
        refs = np.concatenate(
            [_unpack_column(shard["citations"], BLOCK_REF_DTYPE), new_refs]
        )
        ref_shards = self._citing_shards(refs)
        return _pack_shards(np.unique(ref_shards), ref_shards, citations=refs)

    def cut(self, batch: pa.RecordBatch) -> Columns:
        """Extract the text of each row's requested ``blocks``, skipping any out of range."""
        words = Words.of(batch["text"])
        requested = Ragged.from_arrow(batch["blocks"])
        rows = requested.owners
        starts = (
            words.bounds[rows] + requested.values.astype(np.int64) * self.block_windows
        )
        ends = np.minimum(
            starts + self.block_windows + self.min_words - 1, words.bounds[rows + 1]
        )
        is_valid = ends - starts >= self.min_words
        byte_ranges = zip(words.start[starts[is_valid]], words.end[ends[is_valid] - 1])
        return {
            "source_id": batch["doc_id"].to_numpy()[rows[is_valid]],
            "block": requested.values[is_valid],
            "text": [words.data[start:end] for start, end in byte_ranges],
        }

    def parse(self, batch: pa.RecordBatch) -> Columns:
        """Factorize each text against its referenced blocks and remove the duplicate spans."""
        words = Words.of(batch["text"])
        spans = list(self._spans(words.hashes(), batch["cited"]))
        texts = batch["text"].cast(pa.binary()).to_pylist()
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        word_starts = Ragged(words.start, words.bounds)
        for row, row_spans in enumerate(spans):
            if row_spans:
                offsets = np.append(
                    word_starts[row] - text_offsets[row], len(texts[row])
                )
                bounds = [
                    0,
                    *(offsets[word] for span in row_spans for word in span[:2]),
                    offsets[-1],
                ]
                texts[row] = b"".join(
                    texts[row][a:b] for a, b in zip(bounds[::2], bounds[1::2])
                )
        return {
            "doc_id": batch["doc_id"],
            "n_words": word_starts.sizes,
            "n_removed": [
                sum(end - start for start, end, _ in row_spans) for row_spans in spans
            ],
            "spans": spans,
            "text": texts,
        }

    def _spans(
        self, words: Ragged, ref_blocks: pa.ListArray
    ) -> Iterator[list[tuple[int, int, int]]]:
        """Yield each text's duplicate spans, merging adjacent or overlapping factors."""
        n_blocks = ref_blocks.value_lengths().fill_null(0).to_numpy()
        sources = ref_blocks.flatten()
        source_ids = sources.field("source_id").to_pylist()
        blocks = Words.of(sources.field("text")).hashes()
        windows = hash_ngrams(words, self.min_words)
        block_windows = hash_ngrams(blocks, self.min_words)
        for row, block_idx in enumerate(
            np.split(np.arange(len(blocks)), sizes_to_offsets(n_blocks)[1:-1])
        ):
            spans = []
            if len(block_idx):
                reference = blocks.take(block_idx), block_windows.take(block_idx)
                for start, end, block in greedy_factors(
                    words[row], windows[row], *reference, self.min_words
                ):
                    if spans and start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], end, spans[-1][2])
                    else:
                        spans.append((start, end, source_ids[block_idx[block]]))
            yield spans

    def _entries(self, batch: pa.RecordBatch, part: int) -> list[np.ndarray]:
        windows = hash_ngrams(Words.of(batch["text"]).hashes(), self.min_words)
        blocks = (concat_ranges(0, windows.sizes) // self.block_windows).astype(
            np.int32
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), windows.sizes)
        selected_idx = np.flatnonzero(windows.values % INDEX_PARTS == part)
        return [column[selected_idx] for column in (windows.values, doc_ids, blocks)]

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return top_bits(hashes, 32) * self.n_shards >> 32

    def _citing_shards(self, refs: np.ndarray) -> np.ndarray:
        return self._shards(mix64(refs["doc_id"].astype(np.uint64)))


def _find_block_refs(
    texts: DataFrame, matcher: _SubstringMatcher, part: int
) -> DataFrame:
    """Find the earlier documents' blocks that match each ``doc_id`` in one index partition.

    Until a document's references are grouped and deduplicated, there can be one per duplicate
    window. Like the windows, they are therefore shuffled as packed bytes rather than as rows.
    """

    def deduplicate_shard(shard: pa.Table) -> Columns:
        refs = _deduplicate_block_refs(
            _unpack_column(shard["citations"], BLOCK_REF_DTYPE)
        )
        return {name: refs[name].copy() for name in BLOCK_REF_DTYPE.names}

    refs_schema = "shard long, citations binary"
    index_schema = f"{refs_schema}, hashes binary, doc_ids binary, blocks binary"
    index = map_chunks(
        texts, partial(matcher.index, part=part), index_schema, INDEX_CHUNK_BYTES
    )
    packed_refs = map_groups(index, ["shard"], matcher.look_up, refs_schema)
    return map_groups(
        packed_refs,
        ["shard"],
        deduplicate_shard,
        "doc_id long, source_id long, block int",
    )


def _extract_referenced_blocks(
    texts: DataFrame, block_refs: DataFrame, matcher: _SubstringMatcher
) -> DataFrame:
    requested = block_refs.select(col("source_id").alias("doc_id"), "block").distinct()
    requested = requested.groupBy("doc_id").agg(collect_list("block").alias("blocks"))
    schema = "source_id long, block int, text string"
    # The block lists are much smaller than the texts; a shuffle hash join avoids sorting the texts.
    sources = texts.join(requested.hint("shuffle_hash"), "doc_id")
    return map_chunks(sources, matcher.cut, schema).distinct()


def _resolve_duplicate_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all but the earliest entry per hash, and their distinct references."""
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order])
    shared_idx = order[~(is_first & np.roll(is_first, -1))]
    shared_idx = shared_idx[
        np.lexsort((blocks[shared_idx], doc_ids[shared_idx], hashes[shared_idx]))
    ]
    is_first = is_run_start(hashes[shared_idx])
    first_idx = shared_idx[is_first][np.cumsum(is_first) - 1]
    is_later_doc = doc_ids[shared_idx] > doc_ids[first_idx]
    refs = np.empty(is_later_doc.sum(), BLOCK_REF_DTYPE)
    refs["doc_id"] = doc_ids[shared_idx[is_later_doc]]
    refs["source_id"], refs["block"] = (
        doc_ids[first_idx[is_later_doc]],
        blocks[first_idx[is_later_doc]],
    )
    return shared_idx[~is_first], _deduplicate_block_refs(refs)


def _deduplicate_block_refs(refs: np.ndarray) -> np.ndarray:
    refs = refs[np.lexsort([refs[name] for name in reversed(BLOCK_REF_DTYPE.names)])]
    return refs[
        np.any([is_run_start(refs[name]) for name in BLOCK_REF_DTYPE.names], axis=0)
    ]


def _pack_shards(
    output_shards: np.ndarray, shard_ids: np.ndarray, **columns: np.ndarray
) -> dict:
    """Serialize the values into one row per shard in ``output_shards``, preserving their order."""
    keys = np.sort(shard_ids << 32 | np.arange(len(shard_ids)))
    order = keys & 0xFFFFFFFF
    bounds = np.append(keys.searchsorted(output_shards << 32), len(keys))
    packed = {
        name: Ragged(values[order], bounds).to_binary()
        for name, values in columns.items()
    }
    return {"shard": output_shards, **packed}


def _unpack_column(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
