"""Test that quotes and paraphrases of a synthetic benchmark are detected without false positives."""

import random

import numpy as np
import pytest

from orderloom.llm.decontamination import (
    drop_leaks,
    find_benchmark_leaks,
    randomised_svd,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_words,
    table,
)

BENCHMARK_SCHEMA = "item_id string, text string, solution string"


def perturb_words(rng, words):
    """Replace a sixth of the words, delete one, insert one and uppercase the result."""
    perturbed = replace_random_words(rng, words, len(words) // 6)
    del perturbed[rng.randrange(len(perturbed))]
    perturbed.insert(rng.randrange(len(perturbed)), "well,")
    return [word.upper() for word in perturbed]


def extract_ngrams(words, n):
    return set(zip(*(words[offset:] for offset in range(n))))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 50_000])
def test_recall_of_quotes_and_paraphrases(spark, shard_bytes):
    rng = random.Random(1)
    items = [generate_words(rng, rng.randint(15, 70)) for _ in range(300)]
    passages = [*items[:100], *(perturb_words(rng, item) for item in items[100:200])]
    passages += [rng.sample(item, len(item)) for item in items[200:] if len(item) > 30]
    passages += [item[:5] for item in items[200:]]
    word_lists = [
        [*generate_words(rng, rng.randrange(200)), *words, *generate_words(rng, 30)]
        for words in passages
    ]
    word_lists[0] = [*generate_words(rng, 30_000), *items[0]]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    rows = [(str(i), " ".join(item)) for i, item in enumerate(items)]
    rows += [
        rows[1],
        ("twin", rows[1][1]),
        *(("odd", text) for text in EDGE_CASE_TEXTS[:-1]),
    ]
    docs = create_documents_df(spark, texts, (1, texts[1]), (None, texts[2]))
    benchmark = table(spark, rows, BENCHMARK_SCHEMA)
    leaks = find_benchmark_leaks(
        docs, benchmark, shard_bytes=shard_bytes, shards_per_scan=2
    )

    actual = [(row.doc_id, row.item_id) for row in leaks.collect()]
    quotes = {(1, "twin"), *((i, str(i)) for i in range(100))}
    paraphrases = {(i, str(i)) for i in range(100, 200)}
    assert (
        len(actual) == len(set(actual))
        and quotes <= set(actual) <= quotes | paraphrases
    )
    assert len(paraphrases & set(actual)) >= 95
    clean_docs = drop_leaks(docs, leaks)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == docs.count() - len(actual)
    )


@pytest.mark.parametrize(
    "item_words, quoted, n_leaks", [(40, slice(4, 17), 619), (8, slice(0, 8), 602)]
)
def test_detects_quotes_regardless_of_document_frequency(
    spark, item_words, quoted, n_leaks
):
    # Items and documents are synthetic. A third of the documents contain the quote. Another third
    # omit its last word, but can still match an n-gram of the same length via the preceding word.
    rng = random.Random(4)
    items = [generate_words(rng, item_words) for _ in range(40)]
    quote = items[0][quoted]
    items[1][-len(quote) :] = quote
    word_lists = [
        [
            *generate_words(rng, rng.randrange(60)),
            *words,
            *generate_words(rng, rng.randrange(60)),
        ]
        for words in [quote, [*quote[:-1], "other"], []] * 300
    ]
    word_lists += [quote, quote[:5], quote[5:]]
    benchmark = table(
        spark,
        [(str(i), " ".join(item)) for i, item in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    leaks = find_benchmark_leaks(
        create_documents_df(spark, map(" ".join, word_lists)), benchmark
    )

    expected = [
        (doc_id, str(i))
        for doc_id, words in enumerate(word_lists)
        for i, item in enumerate(items)
        if extract_ngrams(words, len(quote)) & extract_ngrams(item, len(quote))
    ]
    actual = sorted((row.doc_id, row.item_id) for row in leaks.collect())
    assert len(actual) == len(expected) == n_leaks
    assert actual == expected


def test_half_item_overlap_requires_answer_or_exact_quote(spark):
    question = generate_words(random.Random(2), 40)
    paraphrase = " ".join([*question[:12], "so", *question[13:21], "what"])
    texts = [
        f"{paraphrase} is Forty-Two.",
        f"{paraphrase} who knows",
        "forty two",
        " ".join(question[20:]),
    ]
    benchmark = table(
        spark, [(None, " ".join(question), "forty two")], BENCHMARK_SCHEMA
    )
    leaks = find_benchmark_leaks(
        create_documents_df(spark, texts), benchmark, answer="solution"
    )
    assert sorted(leaks.collect()) == [(0, None, 0.5, True), (3, None, 0.5, False)]


def test_empty_benchmark_returns_no_leaks(spark):
    docs = create_documents_df(spark, ["some text"])
    assert find_benchmark_leaks(docs, table(spark, [], BENCHMARK_SCHEMA)).isEmpty()


def test_distributed_svd_recovers_leading_subspace(spark):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((400, 5)) @ rng.standard_normal((5, 60))
    matrix += 0.05 * rng.standard_normal(matrix.shape)
    rows = [(list(range(60)), row) for row in matrix.tolist()]
    basis = randomised_svd(
        table(spark, rows, "columns array<int>, values array<float>"), 60, 5
    )
    exact_basis = np.linalg.svd(matrix).Vh[:5]
    assert np.abs(exact_basis @ basis) == pytest.approx(np.eye(5), abs=0.01)
