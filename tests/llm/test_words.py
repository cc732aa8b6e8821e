"""Tests for the vectorised text helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import find_component_roots
from orderloom.llm.batches import iter_chunk_slices
from orderloom.llm.decontamination import lcs_length
from orderloom.llm.words import Words, hash_ngrams
from tests.llm.corpora import reference_connected_components

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\0é\xa0", max_size=40), min_size=1, max_size=6
)


@hypothesis_settings
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokenized = [(text or "").encode().split() for text in texts]
    expected = [
        [tuple(row[i : i + n]) for i in range(len(row) - n + 1)] for row in tokenized
    ]
    hashes = hash_ngrams(
        Words.of(pa.array(["skipped", *texts], pa.string())[1:]).hashes(), n
    )
    assert list(hashes.sizes) == [len(row) for row in expected]
    ngrams = [ngram for row in expected for ngram in row]
    assert (
        len(set(zip(ngrams, hashes.values)))
        == len(set(ngrams))
        == len(set(hashes.values))
    )


def test_long_words_are_hashed_without_truncation():
    words = [
        "aaaaaaaabbbbbbbbcccccccc",
        "aaaaaaaaccccccccbbbbbbbb",
        "z" * 999,
        "z" * 998 + "y",
    ]
    assert len(set(Words.of(pa.array(words)).hashes().values)) == 4


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array([None, "a" * 9000, "b", "c" * 100, "", "d" * 3000])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 4000)] == [
        (0, 1),
        (1, 2),
        (2, 5),
        (5, 6),
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_connected_components_match_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert list(find_component_roots(20, src, dst)) == reference_connected_components(
        20, edges
    )


@hypothesis_settings
@given(st.text("abc", max_size=80), st.text("abcd", max_size=30))
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(row[-1], prev_row[j + 1]))
    assert lcs_length(list(first), list(second)) == row[-1]
