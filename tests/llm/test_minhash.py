"""Test near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random

import pyarrow as pa
import pytest

from orderloom.llm import minhash
from orderloom.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    group_near_duplicates,
    build_shingle_sets,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    generate_words,
)


def brute_force_near_duplicates(texts, n):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {
                tuple(words[start : start + n])
                for start in range(max(len(words) - n + 1, 1))
            }
            if words
            else set()
        )
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    roots = reference_connected_components(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def generate_overlapping_texts():
    """Generate duplicates, near-threshold variants, chained edits and texts sharing a passage."""
    rng = random.Random(1)
    base, passage, chain_start, long_doc = (
        generate_words(rng, n_words) for n_words in (150, 80, 150, 9000)
    )
    chain = [chain_start]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    word_lists = [
        *(replace_random_words(rng, base, rng.randrange(10)) for _ in range(80)),
        *([*passage, *generate_words(rng, rng.randrange(5, 40))] for _ in range(40)),
        *(generate_words(rng, 50) for _ in range(20)),
        *chain,
        long_doc,
        replace_random_words(rng, long_doc, 30),
        long_doc[:4000],
    ]
    edge_cases = ["a b c d e f", "A  b\nc d e", "a b c d", "É x", "é X", "x x", "x x x"]
    texts = [
        *map(" ".join, word_lists),
        *edge_cases,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "block_shingles"), [(5, 400_000), (2, 4_000)])
def test_groups_match_brute_force(spark, n, block_shingles):
    texts = generate_overlapping_texts()
    docs = create_documents_df(spark, texts, (0, texts[0]), (None, texts[0]))
    groups = group_near_duplicates(docs, n, block_shingles=block_shingles)
    expected = brute_force_near_duplicates(texts, n)
    assert_same_rows(groups.collect(), expected)

    deduplicated = drop_near_duplicates(docs, groups)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        row[0] for row in expected if row[3]
    ]


def test_skewed_bucket_preserves_edges_at_exact_threshold(spark):
    # Each 100-word page has a copy truncated to 80 words (at the threshold) or 79 (just below).
    template, texts = [f"t{i}" for i in range(60)], []
    for page in range(30):
        unique_words = [f"p{page}w{i}" for i in range(40)]
        texts += [
            " ".join([*template, *unique_words[:n_unique]])
            for n_unique in (40, 20 - page % 2)
        ]
    expected = brute_force_near_duplicates(texts, 1)
    assert sum(not row[3] for row in expected) == 15
    groups = group_near_duplicates(
        create_documents_df(spark, texts), 1, block_shingles=600
    )
    assert_same_rows(groups.collect(), expected)


def test_shared_template_does_not_trigger_pairwise_verification(spark, monkeypatch):
    rng = random.Random(2)
    template = generate_words(rng, 200)
    pages = [[*template, *generate_words(rng, 50)] for _ in range(400)]
    texts = [
        *map(
            " ".join,
            [*pages, *(replace_random_words(rng, page, 1) for page in pages[:40])],
        )
    ]
    original_check = minhash._check
    candidate_counts = []

    def spy_check(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_check(candidates, *args)

    monkeypatch.setattr(minhash, "_check", spy_check)
    groups = group_near_duplicates(
        create_documents_df(spark, texts), block_shingles=10_000
    )
    assert_same_rows(groups.collect(), brute_force_near_duplicates(texts, 5))
    assert sum(candidate_counts) < len(texts)


def test_signatures_estimate_jaccard_similarity():
    texts = [" ".join(map(str, range(start, start + 600))) for start in (0, 200, 5000)]
    base, overlapping, disjoint = CirculantMinHash.draw(2000, 0).sign(
        build_shingle_sets(pa.array(texts), 1)
    )
    assert (base == overlapping).mean() == pytest.approx(0.5, abs=0.04)
    assert (base == disjoint).mean() < 0.02
