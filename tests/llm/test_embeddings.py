"""Test embedding similarity groups against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.arrays import normalize_rows
from orderloom.llm.embeddings import NO_BALL, HammingIndex, group_similar_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly this cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_groups(spark, vectors, labels, **options):
    df = table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(len(vectors), np.argwhere(adjacency))
    expected = [
        (i, int(adjacency[i].sum()) - 1, root, root == i)
        for i, root in enumerate(roots)
    ]
    return sorted(group_similar_vectors(df, **options).collect()), expected


@pytest.mark.parametrize("max_sample", [4, 60], ids=["tiles", "ball_and_tiles"])
def test_skewed_bucket_preserves_all_edges(spark, max_sample):
    rng = np.random.default_rng(1)
    background = normalize_rows(rng.standard_normal((300, 32)))
    cluster = rotate_to_cosine(rng, np.repeat(background[:1], 150, axis=0), 0.998)
    border_points = rotate_to_cosine(rng, cluster[:40], 0.94)
    vectors = np.vstack(
        [
            background,
            cluster,
            cluster[:20],
            border_points,
            rotate_to_cosine(rng, background[1:60], 0.925),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    options = {"block_rows": 32, "max_sample": max_sample}
    assert_same_rows(*get_actual_and_expected_groups(spark, vectors, labels, **options))


def test_pairs_are_deduplicated_across_hash_tables(spark):
    rng = np.random.default_rng(4)
    originals = normalize_rows(rng.standard_normal((101, 32)))
    vectors = rotate_to_cosine(
        rng, np.repeat(originals, [200] + [4] * 100, axis=0), 0.998
    )
    assert_same_rows(
        *get_actual_and_expected_groups(
            spark, vectors, np.zeros(600, int), block_rows=16
        )
    )


def test_recall_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.standard_normal((600, 96)) + 0.7)
    vectors = np.vstack([centres, rotate_to_cosine(rng, centres, 0.931)])
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, np.zeros(1200, int)
    )
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected)


def test_learned_hash_bits_are_balanced_on_skewed_vectors():
    sample = normalize_rows(
        np.random.default_rng(3).standard_normal((1000, 16)) * np.arange(16) + 9
    )
    index = HammingIndex.fit(sample, 8, 0.93, 0.95)
    bit_frequencies = ((sample - index.mean) @ index.projection > 0).mean(axis=0)
    assert index.key_bits == 8 and np.abs(bit_frequencies - 0.5).max() < 0.1


def test_hash_codes_alone_separate_similar_from_unrelated_pairs():
    rng = np.random.default_rng(5)
    unrelated = normalize_rows(rng.standard_normal((2000, 64)))
    index = HammingIndex.fit(unrelated[200:], 8, 0.93, 0.995)
    vectors = np.vstack([unrelated[:200], rotate_to_cosine(rng, unrelated[:200], 0.93)])
    codes = np.packbits((vectors - index.mean) @ index.projection > 0, axis=1)
    tile_fields = {"table": 0, "low": 0, "high": 0, "block": 0, "ball": NO_BALL}
    tile = pa.Table.from_pylist(
        [{"code": code.tobytes(), **tile_fields} for code in codes]
    )
    pairs = set(zip(*index.candidates(tile)))
    assert {(i, i + 200) for i in range(200)} <= pairs and len(pairs) < 210


def test_vectors_are_deduplicated_by_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (1, None, 0)]
    rows += [(2, [2.0, 0.0], 0), (3, [0.0, 2.0], 0)]
    actual = sorted(group_similar_vectors(table(spark, rows, SCHEMA)).collect())
    assert [row.n_links for row in actual] in ([1, 1, 0], [1, 0, 1])


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    matching_rows = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (40, [1.0] * 3, 1),
        (41, [2.0] * 3, 1),
    ]
    vectors = table(
        spark, [*rows, *matching_rows, matching_rows[0], (None, [1.0, 2.0], 1)], SCHEMA
    )
    expected = [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    expected += [(row[0], 0, row[0], True) for row in rows]
    assert_same_rows(group_similar_vectors(vectors).collect(), expected)
