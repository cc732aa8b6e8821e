"""Tests for the secret scanner. All keys, tokens and passwords here are fake."""

import hashlib
import random
import string

import pytest

from orderloom.llm.queries import secret_findings
from orderloom.llm.secret_scan import (
    fit_secret_scanner,
    redact_secrets,
    samples_from_corpus,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_per_document,
    generate_words,
    table,
)

ACCESS_KEY = "AKIA" + "MADEUP0KEY0000"
HEX_KEY = "0123456789abcdef"
RANDOM_KEY = "q7Zx9KfP2mWv8RtY4bNc6HdJ"
EXPECTED_SPANS = {
    f'\U0001f600 ToKeN\' = "{HEX_KEY}"': [("assign", 12, 28), ("hex", 12, 28)],
    "api_key: twelve.chars": [("assign", 9, 21)],
    "passwd=eleven.char": [],
    "token=secret: hidden.by.first": [],
    "to\N{KELVIN SIGN}en=twelve.chars": [],
    f"x {ACCESS_KEY}.": [("access", 2, 20)],
    f"{HEX_KEY[1:]} {HEX_KEY}": [("hex", 16, 32)],
    f"key {RANDOM_KEY}, then": [("random", 4, 28)],
    "word " * 50_000 + HEX_KEY: [("hex", 250_000, 250_016)],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(300)]
    return fit_secret_scanner(
        samples_from_corpus(create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]))
    )


def test_span_offsets_are_in_code_points(spark, scanner):
    results = evaluate_per_document(spark, EXPECTED_SPANS, scanner.scan("text"))
    assert [row.spans for row in results] == list(EXPECTED_SPANS.values())


def test_with_names_includes_key_names_in_spans_without_redacting_them(spark, scanner):
    text = f"token={HEX_KEY} {RANDOM_KEY}"
    [result] = evaluate_per_document(
        spark, [text], scanner.scan("text", with_names=True)
    )
    assert result.spans == [("assign", 0, 22), ("hex", 6, 22), ("random", 23, 47)]
    assert result.redacted == "token=[SECRET] [SECRET]"


def test_distinguishes_held_out_random_strings_from_identifiers(scanner):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(500)
    ]
    names = [
        sep.join(generate_words(rng, 4))
        for sep in ("", "_", "-", "/")
        for _ in range(100)
    ]
    names += [
        "getUserAccountSettings",
        "MAX_CONNECTION_RETRIES",
        "2024-06-21T10-00-00",
        "-" * 70,
    ]
    assert (scanner.ratios(keys) >= 10).mean() > 0.98
    assert (scanner.ratios(names) < 10).all()


def test_redaction_merges_overlapping_spans_and_preserves_all_rows(spark, scanner):
    text = f"{RANDOM_KEY} and token={HEX_KEY}, é {ACCESS_KEY}"
    docs = create_documents_df(spark, [text, None, "plain"], (0, text), (None, ""))
    redacted = redact_secrets(docs, scanner)
    assert redacted.columns == docs.columns
    expected_text = "[SECRET] and token=[SECRET], é [SECRET]"
    texts = sorted(str(row.text) for row in redacted.collect())
    assert texts == ["", "None", expected_text, expected_text, "plain"]


def test_recomputes_n_chars_only_for_redacted_rows_in_single_scan(spark, scanner):
    rows = [
        (0, f"é {HEX_KEY}", None),
        (1, "plain", 99),
        (2, "plain", None),
        (3, None, 7),
    ]
    redacted = redact_secrets(
        table(spark, rows, "doc_id long, text string, n_chars long"), scanner
    )
    assert sorted(row[:3] for row in redacted.collect()) == [
        (0, "é [SECRET]", 10),
        *rows[1:],
    ]
    assert "pythonUDF1" not in redacted._jdf.queryExecution().executedPlan().toString()


def test_untrained_scanner_detects_only_pattern_matches(spark):
    untrained = fit_secret_scanner(
        table(spark, [(None, True)], "text string, is_random boolean")
    )
    results = evaluate_per_document(
        spark, [RANDOM_KEY, HEX_KEY], untrained.scan("text")
    )
    assert [row.spans for row in results] == [[], [("hex", 0, 16)]]


def test_findings_report_counts_and_hash_of_pattern_spans(spark, tmp_path):
    texts = [
        f"token={HEX_KEY} {RANDOM_KEY} {' '.join(generate_words(random.Random(3), 500))}",
        None,
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:0:22,hex:6:22"
    assert sorted(secret_findings(spark, str(tmp_path)).collect()) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(spans.encode()).hexdigest(),
            f"{spans},random:23:47",
        ),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_assignment_findings_start_at_key_name(spark, tmp_path):
    expected = {
        '\U0001f600 PassWord\'  =  "twelve.chars"': "assign:2:29",
        "apikey:twelve.chars my_api_key=twelve.chars": "assign:0:19,assign:23:43",
        f"secret: {ACCESS_KEY}": "assign:0:26,access:8:26",
        f"{ACCESS_KEY}TOKEN=twelve.chars": "access:0:23,assign:18:36",
        "token=secret=twelve.chars": "assign:0:25",
        "token=secret: hidden.by.first": "",
        "passwd=eleven.char": "",
    }
    create_documents_df(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, expected.values(), strict=True):
        counts = [
            spans.count(secret_type) for secret_type in ("assign", "access", "hex")
        ]
        assert row[1:] == (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
