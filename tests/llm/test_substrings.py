"""Tests for substring deduplication against a brute-force n-gram reference."""

import random

import pytest

from orderloom.llm.substrings import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_words,
)


def brute_force_substring_dedup(texts, n):
    seen = set()
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        removed = {
            i + k for i, ngram in enumerate(ngrams) if ngram in seen for k in range(n)
        }
        seen.update(ngrams)
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize(
    ("n", "block_windows", "shard_bytes"), [(13, 128, 1 << 20), (5, 3, 9000)]
)
def test_substring_dedup_matches_brute_force(spark, n, block_windows, shard_bytes):
    rng = random.Random(1)
    passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 20_000)
    word_lists = [
        *(
            [
                *generate_words(rng, 9),
                *passage[rng.randrange(40) :],
                *generate_words(rng, 9),
            ]
            for _ in range(40)
        ),
        *(rng.choices("ab", k=rng.randrange(150)) for _ in range(60)),
        *(replace_random_words(rng, passage, 4) * 2 for _ in range(10)),
        *[["same"] * 300] * 2,
        long_doc,
        replace_random_words(rng, long_doc, 900),
    ]
    texts = [
        *(rng.choice([" ", "\t\r", "\x0c"]).join(words) for words in word_lists),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    docs = create_documents_df(spark, texts, (0, texts[0]), (None, texts[1]))
    rows = remove_repeated_passages(docs, n, block_windows, shard_bytes).collect()
    expected = list(brute_force_substring_dedup(texts, n))
    actual = ((*row[:3], row.text.encode().split()) for row in rows)
    assert_same_rows(actual, [expected[0], *expected])


def test_spans_report_source_document_and_remaining_whitespace_is_preserved(spark):
    texts = ["a b c d a b c d", "x c d e f y", " é\n\na b  c d e f\tend  b c d\n"]
    assert sorted(
        remove_repeated_passages(create_documents_df(spark, texts), 3).collect()
    ) == [
        (0, 8, 0, [], texts[0]),
        (1, 6, 0, [], texts[1]),
        (2, 11, 9, [(1, 7, 0), (8, 11, 0)], " é\n\nend  "),
    ]
