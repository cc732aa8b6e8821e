"""Near-duplicate embedding detection using iterative quantisation and multi-index hashing.

Iterative quantisation (ITQ; Gong and Lazebnik, 2011) learns rotations whose output signs form
balanced binary codes. As in multi-index hashing (Norouzi, Punjani and Fleet, 2012), each substring
of the code keys one hash table. Vectors that collide in a table and are close in Hamming distance
become candidates, which are verified by exact cosine similarity. Oversized buckets are split into
tiles that together cover every pair. Tasks return link counts and a spanning forest, never pairs.

Only the packed codes are replicated to every table. A full vector is shuffled once to join on its
id, and then only to the tiles in which it has a candidate.

A near-duplicate cluster large enough to appear in the sample gets a ball around its centroid, with
a radius of half the threshold angle. Any two vectors in a ball are linked, so their links are
counted without pairwise comparison.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from orderloom.distributed.components import connected_components
from orderloom.distributed.joins import salted_join
from orderloom.llm.arrays import Ragged, find_component_roots, normalize_rows
from orderloom.llm.batches import Columns, map_groups
from orderloom.llm.training import uniform
from orderloom.sources.staging import release, releasing_shuffles, stage

ROTATION_BITS = 64
ROTATION_STEPS = 30
MAX_TABLES = 128
# Minimum code length, even if the keys need fewer bits, to limit false-positive candidates.
MIN_CODE_BITS = 256
# Key length is chosen so that the largest label has about BUCKET_ROWS rows per bucket.
MIN_KEY_BITS = 8
BUCKET_ROWS = 256
MIN_SAMPLE = 64
CALIBRATION_PAIRS = 4000
# Reject pairs whose Hamming distance is this many standard deviations above the calibration mean.
HAMMING_SLACK = 6.0
# Minimum number of sample vectors in a neighbourhood to form a ball.
MIN_BALL_SAMPLE = 8
NO_BALL = -1
DEDUP_KEY = ["fingerprint", "check"]
ROW_KEY = ["vec_id", "fingerprint"]
TILE_KEY = ["bucket", "low", "high"]
TILE_ASSIGNMENT_SCHEMA = (
    "vec_id long, table int, bucket long, low long, high long, block long"
)


@dataclass(frozen=True)
class HammingIndex:
    """A learned binary code split into ``n_tables`` keys of ``key_bits``, plus ball centroids."""

    centres: np.ndarray
    min_cosine: float
    mean: np.ndarray
    projection: np.ndarray
    n_tables: int
    key_bits: int
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, key_bits: int, min_cosine: float, recall: float
    ) -> "HammingIndex":
        """Train on half of ``sample``, adding tables until the held-out half reaches ``recall``.

        Recall is measured on pairs at exactly ``min_cosine``, the worst case. If no table count
        reaches the target, the keys are shortened, falling back to exhaustive search in one bucket.
        """
        dim = sample.shape[1]
        centroids = _find_dense_centroids(sample, min_cosine)
        exhaustive = cls(
            centroids, min_cosine, np.zeros(dim), np.zeros((dim, 0)), 1, 0, 0
        )
        if len(sample) < MIN_SAMPLE:
            return exhaustive
        rng = np.random.default_rng(0)
        mean = sample[::2].mean(axis=0)
        centred = sample[::2] - mean
        pca_axes = np.linalg.svd(centred, full_matrices=False).Vh[:ROTATION_BITS].T
        left, right = (
            side - mean
            for side in _make_calibration_pairs(sample[1::2], min_cosine, rng)
        )
        projection = exhaustive.projection
        bit_diffs = np.zeros((CALIBRATION_PAIRS, 0), bool)
        for n_bits in range(min(key_bits, pca_axes.shape[1]), 0, -1):
            missed = np.ones(CALIBRATION_PAIRS, bool)
            for n_tables in range(1, MAX_TABLES + 1):
                total_bits = n_tables * n_bits
                while projection.shape[1] < max(total_bits, MIN_CODE_BITS):
                    new_axes = pca_axes @ fit_itq_rotation(centred @ pca_axes, rng)
                    projection = np.hstack([projection, new_axes])
                    bit_diffs = np.hstack(
                        [bit_diffs, (left @ new_axes > 0) != (right @ new_axes > 0)]
                    )
                missed &= bit_diffs[:, total_bits - n_bits : total_bits].any(axis=1)
                if missed.mean() <= 1 - recall:
                    distances = bit_diffs.sum(axis=1)
                    radius = distances.mean() + HAMMING_SLACK * distances.std()
                    return cls(
                        centroids,
                        min_cosine,
                        mean,
                        projection,
                        n_tables,
                        n_bits,
                        radius,
                    )
        return exhaustive

    def encode(self, embedding_col: str) -> Column:
        """Encode each vector as a struct of its packed ``code``, table ``keys`` and ``ball`` id.

        Vectors whose dimension differs from the sample's get key 0 in every table, so all collide.
        """
        # Use slightly under half the angle so rounding cannot put dissimilar vectors in one ball.
        ball_cosine = math.sqrt((1 + self.min_cosine) / 2) + 1e-9

        def encode_batch(embeddings: pa.Array) -> pa.Array:
            vectors = Ragged.from_arrow(embeddings)
            same_dim_rows = np.flatnonzero(vectors.sizes == len(self.mean))
            unit_vectors = _to_unit_vectors(vectors.take(same_dim_rows), len(self.mean))
            bits = np.zeros((len(vectors), self.projection.shape[1]), bool)
            bits[same_dim_rows] = (unit_vectors - self.mean) @ self.projection > 0
            in_ball = unit_vectors @ self.centres.T >= ball_cosine
            matching_balls = np.where(in_ball, np.arange(len(self.centres)), NO_BALL)
            ball_ids = np.full(len(vectors), NO_BALL)
            ball_ids[same_dim_rows] = matching_balls.max(axis=1, initial=NO_BALL)
            codes = Ragged.from_matrix(np.packbits(bits, axis=1)).to_binary()
            keys = Ragged.from_matrix(self._keys(bits)).to_arrow()
            return pa.StructArray.from_arrays(
                [codes, keys, ball_ids], ["code", "keys", "ball"]
            )

        return arrow_udf(encode_batch, "code binary, keys array<long>, ball long")(
            col(embedding_col)
        )

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's row pairs within the Hamming radius, excluding pairs in the same ball.

        Each pair is emitted only for the first table in which it collides.
        """
        blocks, ball_ids = (tile[name].to_numpy() for name in ("block", "ball"))
        low, high, table = (tile[name][0].as_py() for name in ("low", "high", "table"))
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
            len(tile), -1
        )
        bits = np.unpackbits(codes, axis=1)
        signs = 2 * bits.astype(np.float32) - 1
        is_candidate = signs[left] @ signs[right].T >= bits.shape[1] - 2 * self.radius
        is_candidate &= (left[:, None] < right) | (low != high)
        is_candidate &= (ball_ids[left, None] != ball_ids[right]) | (
            ball_ids[right] == NO_BALL
        )
        if is_candidate.any():
            for keys in self._keys(bits).T[:table]:
                is_candidate &= keys[left, None] != keys[right]
        left_idx, right_idx = np.nonzero(is_candidate)
        return left[left_idx], right[right_idx]

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        substrings = bits[:, : self.n_tables * self.key_bits]
        substrings = substrings.reshape(len(bits), self.n_tables, self.key_bits)
        return substrings @ (1 << np.arange(self.key_bits))


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    max_sample: int = 4096,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same ``label`` and dimension and the double-precision
    cosine similarity of their ``embedding`` is at least ``min_cosine``. ``n_links`` counts direct
    links, ``component_id`` is the lowest id in the connected component, and that vector is marked
    ``kept``. The index is trained on at most ``max_sample`` vectors and applied to all of them.
    Pairs at the threshold are found with roughly the given ``recall``, closer pairs with higher
    recall, and exact duplicates always.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or
    has a null label. Rows with a null id are dropped, and rows that share an id are deduplicated
    deterministically.
    """
    fingerprinted = _add_fingerprints(vectors)
    valid_vectors = fingerprinted.where(col("fingerprint").isNotNull()).select(
        *ROW_KEY, "embedding"
    )
    with releasing_shuffles(vectors.sparkSession):
        group_cols = ["space", "length", *DEDUP_KEY]
        dedup_exprs = (max_by(name, "fingerprint").alias(name) for name in group_cols)
        members = stage(fingerprinted.groupBy("vec_id").agg(*dedup_exprs))
        points = stage(
            members.where(col("fingerprint").isNotNull())
            .groupBy(group_cols)
            .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        )
        index = _fit_index(points, valid_vectors, min_cosine, recall, max_sample)
        codes = valid_vectors.withColumn("found", index.encode("embedding")).select(
            *ROW_KEY, "found.*"
        )
        encoded = stage(points.join(codes, ROW_KEY).distinct())
        hash_links = _find_links_in_hash_tables(
            encoded, valid_vectors, index, block_rows
        )
        links = hash_links.unionByName(_find_links_in_balls(encoded))
        degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        roots = connected_components(links, "vec_id", "root").withColumnRenamed(
            "node", "vec_id"
        )
        components = stage(
            points.join(degrees, "vec_id", "left")
            .join(roots, "vec_id", "left")
            .select(
                *DEDUP_KEY,
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("root", "vec_id").alias("component_id"),
            )
        )
        release(points, encoded, hash_links)
    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        members, components, DEDUP_KEY, "left", scatter_by="vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def fit_itq_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that minimises binary quantisation error, from a random initialisation."""
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2)).Q
    for _ in range(ROTATION_STEPS):
        u, _, vh = np.linalg.svd(
            centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vh
    return rotation


def _add_fingerprints(vectors: DataFrame) -> DataFrame:
    """Fingerprint rows with an id. Duplicates share ``DEDUP_KEY``; invalid vectors get null."""
    row = struct("label", "embedding")
    dim = size("embedding")
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        "embedding",
        dim.alias("length"),
        xxhash64("label", dim).alias("space"),
        when(is_valid, xxhash64(row)).alias("fingerprint"),
        F.hash(row).alias("check"),
    )


def _fit_index(
    points: DataFrame,
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
    max_sample: int,
) -> HammingIndex:
    """Fit the index on a sample of the vectors with the most common dimension."""
    space_counts = points.groupBy("space", "length").count()
    dim_counts = space_counts.groupBy("length").agg(
        F.sum("count").alias("n"), F.max("count")
    )
    dim, n_points, max_label_rows = dim_counts.orderBy(desc("n"), "length").first() or (
        1,
        1,
        1,
    )
    sample_key = uniform("vec_id")
    sampled = points.where(
        (col("length") == dim) & (sample_key < max_sample / n_points)
    )
    sampled = sampled.orderBy(sample_key, "vec_id").limit(max_sample).select(ROW_KEY)
    sampled = (
        vectors.join(broadcast(sampled), ROW_KEY)
        .distinct()
        .withColumn("turn", sample_key)
        .toArrow()
    )
    sampled = sampled.sort_by([("turn", "ascending"), ("vec_id", "ascending")])
    sample = _to_unit_vectors(Ragged.from_arrow(sampled["embedding"]), dim)
    key_bits = max(math.ceil(math.log2(max_label_rows / BUCKET_ROWS)), MIN_KEY_BITS)
    return HammingIndex.fit(sample, key_bits, min_cosine, recall)


def _find_links_in_balls(encoded: DataFrame) -> DataFrame:
    """Return the within-ball ``n_links`` and ``root`` for each point assigned to a ball."""
    ball_members = encoded.where(col("ball") != NO_BALL)
    ball_key = ["ball", "space"]
    totals = ball_members.groupBy(ball_key).agg(
        F.sum("copies").alias("n"), F.min("vec_id").alias("root")
    )
    n_links = (col("n") - col("copies")).alias("n_links")
    return salted_join(
        ball_members, stage(totals), ball_key, scatter_by="vec_id"
    ).select("vec_id", n_links, "root")


def _find_links_in_hash_tables(
    encoded: DataFrame, vectors: DataFrame, index: HammingIndex, block_rows: int
) -> DataFrame:
    """Return the per-tile ``n_links`` and ``root`` for each linked point."""
    assignments = _assign_candidate_tiles(encoded, index, block_rows)
    candidates = stage(
        assignments.join(encoded.select(*ROW_KEY, "copies", "code", "ball"), "vec_id")
    )
    candidate_vectors = (
        vectors.join(candidates, ROW_KEY, "left_semi")
        .distinct()
        .join(candidates, ROW_KEY)
    )
    schema = "vec_id long, n_links long, root long"
    links = stage(
        map_groups(
            candidate_vectors, TILE_KEY, lambda tile: _rerank(tile, index), schema
        )
    )
    release(assignments, candidates)
    return links


def _assign_candidate_tiles(
    encoded: DataFrame, index: HammingIndex, block_rows: int
) -> DataFrame:
    """Assign each point to the tiles in which it has a candidate, using only the binary codes.

    In an oversized bucket, the largest ball (the core) gets its own blocks, which are paired only
    with non-core blocks.
    """

    def filter_candidates(tile: pa.Table) -> Columns:
        candidates = tile.take(np.union1d(*index.candidates(tile)))
        return {
            name: candidates[name].combine_chunks() for name in candidates.column_names
        }

    table_and_key = posexplode("keys").alias("table", "key")
    entries = encoded.select("vec_id", "space", "code", "ball", table_and_key)
    entries = entries.withColumn("bucket", xxhash64("space", "table", "key")).drop(
        "space", "key"
    )
    oversized_buckets = stage(_find_oversized_buckets(entries, block_rows))
    n_non_core = col("n_loose")
    n_core = col("n_core")
    in_core = col("ball") == col("core")
    id_hash = xxhash64("vec_id")
    block = when(in_core, n_non_core + pmod(id_hash, n_core)).otherwise(
        pmod(id_hash, n_non_core)
    )
    n_paired_blocks = when(in_core, n_non_core).otherwise(n_non_core + n_core)
    tiled = (
        entries.join(oversized_buckets, "bucket", "left")
        .fillna({"n_loose": 1, "n_core": 0})
        .where(n_non_core > 0)
        .withColumn("block", block)
        .withColumn(
            "other", explode(sequence(lit(0).cast("long"), n_paired_blocks - 1))
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("core", "n_loose", "n_core", "other")
    )
    assignments = stage(
        map_groups(tiled, TILE_KEY, filter_candidates, TILE_ASSIGNMENT_SCHEMA)
    )
    release(oversized_buckets)
    return assignments


def _find_oversized_buckets(entries: DataFrame, block_rows: int) -> DataFrame:
    """Return buckets over ``block_rows`` with their largest ball and core/non-core block counts."""
    counts = entries.groupBy("bucket", "ball").count()
    largest_ball = F.max(when(col("ball") != NO_BALL, struct("count", "ball")))
    core_size = coalesce(largest_ball["count"], lit(0))
    buckets = counts.groupBy("bucket").agg(
        F.sum("count").alias("n_rows"),
        largest_ball["ball"].alias("core"),
        ceil(core_size / block_rows).alias("n_core"),
        ceil((F.sum("count") - core_size) / block_rows).alias("n_loose"),
    )
    return buckets.where(col("n_rows") > block_rows).drop("n_rows")


def _rerank(tile: pa.Table, index: HammingIndex) -> Columns:
    ids, copies = (tile[name].to_numpy() for name in ("vec_id", "copies"))
    vectors = Ragged.from_arrow(tile["embedding"])
    unit_vectors = _to_unit_vectors(vectors, vectors.sizes[0])
    left, right = index.candidates(tile)
    is_similar = (unit_vectors @ unit_vectors.T)[left, right] >= index.min_cosine
    left, right = left[is_similar], right[is_similar]
    n_links = np.bincount(left, copies[right], len(ids)).astype(np.int64)
    n_links += np.bincount(right, copies[left], len(ids)).astype(np.int64)
    roots = find_component_roots(len(ids), left, right)
    has_links = n_links > 0
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return {
        "vec_id": ids[has_links],
        "n_links": n_links[has_links],
        "root": min_ids[roots[has_links]],
    }


def _to_unit_vectors(vectors: Ragged, dim: int) -> np.ndarray:
    """L2-normalise vectors in double precision, rescaling first to avoid overflow when squaring."""
    matrix = vectors.values.astype(np.float64).reshape(len(vectors), dim)
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _find_dense_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the unit-length centroids of large near-duplicate clusters in the sample."""
    sums, unassigned = [], np.ones(len(sample), bool)
    for offset in range(0, len(sample), BUCKET_ROWS):
        for is_neighbour in (
            sample[offset : offset + BUCKET_ROWS] @ sample.T >= min_cosine
        ):
            if (is_neighbour & unassigned).sum() >= MIN_BALL_SAMPLE:
                sums.append(sample[is_neighbour].sum(axis=0))
                unassigned &= ~is_neighbour
    return normalize_rows(np.reshape(sums, (len(sums), sample.shape[1])))


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with similarity ``cosine`` by rotating sample vectors towards other ones."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = normalize_rows(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
