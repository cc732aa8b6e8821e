"""Near-duplicate detection with circulant MinHash (Li and Li, 2021) and exact Jaccard checks.

1. Compute a signature for each document and deduplicate identical shingle sets.
2. Hash the signature bands into LSH buckets. A bucket's pivot is the id with the lowest hash, so it
   most likely belongs to the bucket's largest cluster. Buckets with the same pivot are merged into
   one group, so a text is shuffled once per pivot rather than once per band.
3. Verify groups that fit in a single size-bounded block directly, on the full shingle sets.
4. Regroup the members of larger groups by their rarest shingles (prefix filtering). This preserves
   every similar pair but separates pages that only share a template.
5. Compare each block of these groups with the pivot. Members still not connected to the pivot are
   then compared against every block of their group.

Every similar pair that shares a bucket ends up connected without materializing candidate pairs,
and runtime is linear in group size even for huge groups of near duplicates or boilerplate pages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.distributed.components import connected_components
from orderloom.distributed.joins import salted_join
from orderloom.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    mix64,
    is_run_start,
    concat_ranges,
    top_bits,
)
from orderloom.llm.batches import (
    Columns,
    map_groups,
    map_chunks,
    apply_text_udf,
    sum_over_chunks,
)
from orderloom.llm.words import Words, hash_ngrams
from orderloom.sources.staging import release, releasing_shuffles, stage

UNIVERSE_BITS = 20
# Shingle hash bits appended to each signature value to distinguish shingles whose positions collide.
TAG_BITS = 12
SHINGLES_PER_STEP = 1024
# Fixed per-document cost, in shingles, which also bounds the number of documents in a block.
DOCUMENT_OVERHEAD = 256
# Prune pairs whose signature agreement is this many standard deviations below the threshold.
SIGNATURE_SLACK = 6.0
# Texts and bands are joined to much smaller key tables, so use a hash join to avoid sorting them.
HASH_JOIN = "shuffle_hash"
SET_KEY = ["set_sum", "set_check"]
TILE_KEY = ["pivot", "block", "probes"]
TILE_ASSIGNMENT_SCHEMA = (
    "pivot long, doc_id long, block long, probes long, probe boolean"
)


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with two permutations: one for the shingles, one shifted for each signature value."""

    initial: np.ndarray
    circle: np.ndarray
    length: int

    @classmethod
    def draw(cls, length: int, seed: int) -> "CirculantMinHash":
        """Generate random permutations for signatures of ``length`` values."""
        rng = np.random.default_rng(seed)
        initial, second = (
            rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in "ab"
        )
        circulant = np.concatenate([second, second[: length - 1]]).astype(np.uint32)
        return cls(initial, circulant << TAG_BITS, length)

    def sign(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute each set's signature: the minimum permuted shingle and its tag for each shift."""
        shifts = sliding_window_view(self.circle, self.length)
        positions = self.initial[top_bits(shingle_sets.values, UNIVERSE_BITS)]
        tags = (shingle_sets.values & ((1 << TAG_BITS) - 1)).astype(np.uint32)
        signatures = np.full((len(shingle_sets), self.length), ~np.uint32(0))
        for signature, (start, end) in zip(
            signatures, pairwise(shingle_sets.bounds.tolist())
        ):
            for offset in range(start, end, SHINGLES_PER_STEP):
                chunk = slice(offset, min(offset + SHINGLES_PER_STEP, end))
                permuted = shifts[positions[chunk]]
                permuted |= tags[chunk, None]
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 40,
    band_rows: int = 6,
    block_shingles: int = 400_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased word shingle sets is at
    least ``min_percent``. ``component_id`` is the lowest id in the connected component, and that
    document is marked ``kept``. The default bands miss about 5 in a million pairs at 80%.

    A text shorter than ``shingle_words`` is treated as a single shingle. Null texts and texts with
    no words are never linked. Rows with a null id are dropped and duplicate rows count once. An id
    with several different texts produces one row per distinct result.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.where(col("doc_id").isNotNull())
    hasher = CirculantMinHash.draw(bands * band_rows, seed)
    matcher = _MinHashMatcher(hasher, band_rows, shingle_words, min_percent)
    schema = "n_shingles long, set_sum long, set_check long, buckets array<long>"
    with releasing_shuffles(docs.sparkSession):
        hashed = texts.select(
            "doc_id", apply_text_udf(matcher.describe, schema, "text").alias("set")
        )
        hashed = stage(hashed.select("doc_id", "set.*"))
        unique_sets = stage(
            hashed.where(col("n_shingles") > 0)
            .groupBy(SET_KEY)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("doc_id", "n_shingles", "buckets")
                )
            )
        )
        banded = unique_sets.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        members = _build_pivot_groups(banded.withColumn("leads", lit(True)))
        link_dfs = list(_find_verified_links(members, texts, matcher, block_shingles))
        links = reduce(DataFrame.union, link_dfs)
        roots = connected_components(links, "doc_id", "root").withColumnRenamed(
            "node", "doc_id"
        )
        component = coalesce("root", "doc_id").alias("component_id")
        set_components = stage(
            unique_sets.join(roots, "doc_id", "left").select(*SET_KEY, component)
        )
        release(unique_sets, members, *link_dfs)
    return (
        salted_join(hashed, set_components, SET_KEY, "left", scatter_by="doc_id")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        .distinct()
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``groups``, deduplicated by id and text."""
    kept_ids = groups.where("kept").select("doc_id")
    deduplicated = docs.join(kept_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return deduplicated.to(docs.schema)


def build_shingle_sets(texts: pa.Array, n: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``n``-word shingles."""
    words = Words.of(pc.ascii_lower(texts)).hashes()
    pad_sizes = np.where(words.sizes > 0, np.maximum(n - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    shingles = hash_ngrams(Ragged(padded, sizes_to_offsets(words.sizes + pad_sizes)), n)
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(is_run_start(shingles.values) | is_run_start(shingles.owners))


@dataclass(frozen=True)
class _MinHashMatcher:
    """Executor-side logic for computing signatures, prefix filtering and linking within a block."""

    hasher: CirculantMinHash
    band_rows: int
    shingle_words: int
    min_percent: int

    def describe(self, texts: pa.Array) -> Columns:
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        indexed = np.arange(
            self.hasher.length, dtype=np.uint64
        ) << 32 | self.hasher.sign(shingle_sets)
        buckets = (
            mix64(indexed).reshape(len(shingle_sets), -1, self.band_rows).sum(axis=2)
        )
        return {
            "n_shingles": shingle_sets.sizes,
            "set_sum": shingle_sets.sums().view(np.int64),
            "set_check": shingle_sets.holding(mix64(shingle_sets.values))
            .sums()
            .view(np.int64),
            "buckets": Ragged.from_matrix(buckets.view(np.int64)).to_arrow(),
        }

    def sketch(self, texts: pa.Array) -> Columns:
        """Return signatures truncated to one byte per value, enough to estimate similarity."""
        signatures = self.hasher.sign(build_shingle_sets(texts, self.shingle_words))
        return {
            "signature": Ragged.from_matrix(signatures.astype(np.uint8)).to_binary()
        }

    def count(self, counts: np.ndarray, batch: pa.RecordBatch) -> None:
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        np.add.at(counts, top_bits(shingle_sets.values, UNIVERSE_BITS), 1)

    def rarest(self, counts: np.ndarray, batch: pa.RecordBatch) -> Columns:
        """Return each set's prefix: the shingles that could be the rarest shared with a similar set.

        This is the prefix filter of Xiao et al. (2008): a prefix shingle must be followed by enough
        more frequent ones to reach the required overlap. The smaller set of a pair has a shorter
        prefix, flagged by ``leads``. The filter is valid for any fixed ordering, so collisions in
        ``counts`` affect performance but not recall.
        """
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        row_indices = shingle_sets.owners
        percent = self.min_percent
        shingles = shingle_sets.values[
            np.lexsort(
                (counts[top_bits(shingle_sets.values, UNIVERSE_BITS)], row_indices)
            )
        ]
        sizes = shingle_sets.sizes[row_indices]
        remaining = sizes - concat_ranges(0, shingle_sets.sizes)
        prefix = np.flatnonzero(100 * remaining >= percent * sizes)
        return {
            "doc_id": batch["doc_id"].take(row_indices[prefix]),
            "n_shingles": sizes[prefix],
            "bucket": shingles[prefix].view(np.int64),
            "leads": (100 + percent) * remaining[prefix] >= 2 * percent * sizes[prefix],
        }

    def screen(self, block: pa.Table) -> Columns:
        """Filter the block to rows that have a candidate match, using signatures only."""
        ids, is_probe = (block[name].to_numpy() for name in ("doc_id", "probe"))
        signatures = np.frombuffer(b"".join(block["signature"].to_numpy()), np.uint8)
        signatures = signatures.reshape(len(ids), -1)
        matched = np.zeros(len(ids), bool)
        pending = np.ones(len(ids), bool)
        for row in np.flatnonzero(is_probe):
            pending[row] = False
            candidates = np.flatnonzero(
                pending & (ids != ids[row]) & ~(matched & matched[row])
            )
            candidates = candidates[
                self._agree(signatures[row], signatures[candidates])
            ]
            if len(candidates):
                matched[candidates] = matched[row] = True
        filtered = block.drop_columns("signature").filter(matched)
        return {name: filtered[name].combine_chunks() for name in filtered.column_names}

    def link(self, block: pa.Table) -> Columns:
        """Compare each probe with rows outside its component and return links to component roots.

        The pivot is always the root of its own component.
        """
        ids, pivots, is_probe = (
            block[name].to_numpy() for name in ("doc_id", "pivot", "probe")
        )
        shingle_sets = build_shingle_sets(
            block["text"].combine_chunks(), self.shingle_words
        )
        signatures = self.hasher.sign(shingle_sets)
        roots = ids.copy()
        pending = np.ones(len(ids), bool)
        for row in np.flatnonzero(is_probe):
            pending[row] = False
            candidates = np.flatnonzero(pending & (roots != roots[row]))
            candidates = candidates[
                self._agree(signatures[row], signatures[candidates])
            ]
            if len(candidates):
                merged = roots[
                    np.append(
                        candidates[
                            self._similar(
                                shingle_sets[row], shingle_sets.take(candidates)
                            )
                        ],
                        row,
                    )
                ]
                roots[np.isin(roots, merged)] = (
                    pivots[0] if pivots[0] in merged else merged.min()
                )
        non_root = roots != ids
        return {
            "pivot": pivots[non_root],
            "doc_id": ids[non_root],
            "root": roots[non_root],
        }

    def _agree(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        threshold = self.min_percent / 100
        length = self.hasher.length
        min_agreement = threshold * length - SIGNATURE_SLACK * math.sqrt(
            threshold * (1 - threshold) * length
        )
        return (candidates == signature).sum(axis=1) >= min_agreement

    def _similar(self, shingles: np.ndarray, candidates: Ragged) -> np.ndarray:
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidates.values), mode="clip")
            == candidates.values
        )
        overlap = candidates.where(is_shared).sizes
        return 100 * overlap >= self.min_percent * (
            len(shingles) + candidates.sizes - overlap
        )


def _build_pivot_groups(entries: DataFrame) -> DataFrame:
    """Return one row per set and ``pivot``, for buckets with multiple sets and a ``leads`` entry."""
    pivot = min_by("doc_id", xxhash64("doc_id")).alias("pivot")
    is_shared = ((F.count("*") > 1) & bool_or("leads")).alias("shared")
    shared_buckets = stage(
        entries.groupBy("bucket").agg(pivot, is_shared).where("shared").drop("shared")
    )
    members = entries.join(shared_buckets.hint(HASH_JOIN), "bucket").drop(
        "bucket", "leads"
    )
    members = stage(members.distinct())
    release(shared_buckets)
    return members


def _find_verified_links(
    members: DataFrame, texts: DataFrame, judge: _MinHashMatcher, block_shingles: int
) -> Iterator[DataFrame]:
    """Yield staged ``doc_id`` to ``root`` links that connect all similar pairs in each group."""
    texts = _get_member_texts(members, texts)
    members = _with_block_counts(members, block_shingles)
    yield _check(
        _assign_pivot_blocks(members.where(col("n_blocks") == 1)), texts, judge
    )
    large_group_texts = _get_member_texts(members.where(col("n_blocks") > 1), texts)
    if not large_group_texts.isEmpty():
        yield from _find_links_by_rare_shingles(
            large_group_texts, judge, block_shingles
        )
    release(texts, large_group_texts)


def _find_links_by_rare_shingles(
    texts: DataFrame, judge: _MinHashMatcher, block_shingles: int
) -> Iterator[DataFrame]:
    """Yield staged links that connect all similar pairs in ``texts``, using prefix filtering.

    One shared shingle is weak evidence, so a text is only shuffled to tiles where its signature
    has a candidate match.
    """
    counts = sum_over_chunks(texts, judge.count, (1 << UNIVERSE_BITS,))
    schema = "doc_id long, n_shingles long, bucket long, leads boolean"
    groups = _build_pivot_groups(
        map_chunks(texts, partial(judge.rarest, counts), schema)
    )
    signature = apply_text_udf(judge.sketch, "signature binary", "text")["signature"]
    signatures = stage(texts.select("doc_id", signature.alias("signature")))

    def screen_and_verify(placed: DataFrame) -> DataFrame:
        candidates = map_groups(
            placed.join(signatures, "doc_id"),
            TILE_KEY,
            judge.screen,
            TILE_ASSIGNMENT_SCHEMA,
        )
        return _check(candidates, texts, judge)

    members = _with_block_counts(groups, block_shingles)
    links = screen_and_verify(_assign_pivot_blocks(members))
    yield links

    unmatched = members.where((col("n_blocks") > 1) & (col("doc_id") != col("pivot")))
    unmatched = stage(
        unmatched.join(links.where("root = pivot"), ["pivot", "doc_id"], "left_anti")
    )
    if not unmatched.isEmpty():
        probe_block_counts = stage(
            _count_blocks(unmatched, block_shingles, "n_probe_blocks")
        )
        probes = salted_join(
            unmatched, probe_block_counts, "pivot", scatter_by="doc_id"
        )
        targets = salted_join(members, probe_block_counts, "pivot", scatter_by="doc_id")
        probes = _assign_tile(
            probes,
            explode(_all_block_ids("n_blocks")),
            _hash_block_id("n_probe_blocks"),
            True,
        )
        targets = _assign_tile(
            targets,
            _hash_block_id("n_blocks"),
            explode(_all_block_ids("n_probe_blocks")),
            False,
        )
        yield screen_and_verify(probes.unionByName(targets))
    release(groups, signatures, unmatched)


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return stage(texts.join(members.hint(HASH_JOIN), "doc_id", "left_semi").distinct())


def _count_blocks(members: DataFrame, block_shingles: int, name: str) -> DataFrame:
    total_size = F.sum(col("n_shingles") + DOCUMENT_OVERHEAD)
    return members.groupBy("pivot").agg(ceil(total_size / block_shingles).alias(name))


def _with_block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    block_counts = _count_blocks(members, block_shingles, "n_blocks")
    return salted_join(members, block_counts, "pivot", scatter_by="doc_id")


def _assign_pivot_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group and replicate the pivot to every block."""
    is_pivot = col("doc_id") == col("pivot")
    block_ids = when(is_pivot, _all_block_ids("n_blocks")).otherwise(
        array(_hash_block_id("n_blocks"))
    )
    return _assign_tile(members, explode(block_ids), lit(0).cast("long"), True)


def _check(placed: DataFrame, texts: DataFrame, judge: _MinHashMatcher) -> DataFrame:
    schema = "pivot long, doc_id long, root long"
    return stage(map_groups(placed.join(texts, "doc_id"), TILE_KEY, judge.link, schema))


def _assign_tile(
    df: DataFrame, block: Column, probe_block: Column, is_probe: bool
) -> DataFrame:
    assignments = df.select(
        "pivot", "doc_id", block.alias("block"), probe_block.alias("probes")
    )
    return assignments.withColumn("probe", lit(is_probe))


def _hash_block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(n_blocks_col) - 1)
