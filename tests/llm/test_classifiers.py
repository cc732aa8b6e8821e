"""Tests for the language, quality and toxicity models on held-out texts, and for their solvers."""

import itertools
import random

import numpy as np
import pytest

from orderloom.llm.arrays import Ragged, sizes_to_offsets
from orderloom.llm.language import (
    LanguageModel,
    build_codebook,
    fit_language_model,
    filter_identified_languages,
)
from orderloom.llm.quality import fit_quality_model
from orderloom.llm.toxicity import fit_cumulative_link, fit_toxicity_model
from orderloom.llm.training import ClassSample, fit_linear_svm
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_per_document,
    generate_words,
    table,
)

LANGUAGE_SYLLABLES = {
    "aa": ("ka", "to", "mi", "ru"),
    "bb": ("sch", "ein", "öl", "pf"),
    "cc": ("да", "но", "ви", "сто"),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic insults, keyed by toxicity grade.
INSULTS = {1: ("grumpkin", "noodlehead"), 3: ("vilewretch", "rotfiend")}


def generate_language_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(LANGUAGE_SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def test_stratified_sample_is_bounded_and_keeps_rare_classes(spark):
    rows = [(i, i if i < 2 else 2 + (i % 10 > 0)) for i in range(2000)]
    labels = table(spark, [*rows, (None, 3), (5, None)], "doc_id long, label int")
    counts = dict(ClassSample.draw(labels, 202).ids.groupBy("label").count().collect())
    assert sum(counts.values()) <= 202 and counts[0] == counts[1] == 1
    assert counts[2] == pytest.approx(100, abs=25) and counts[3] == pytest.approx(
        100, abs=25
    )


def test_linear_svm_finds_maximum_margin():
    points = np.array([-3.0, 1.0, 3.0, 6.0])
    indices = Ragged(np.zeros(4, int), np.arange(5))
    labels = np.array([[-1.0], [-1], [1], [1]])
    weights, bias = fit_linear_svm(
        indices, indices.holding(points), labels, 1, cost=100, tolerance=1e-6
    )
    assert (weights.item(), bias.item()) == pytest.approx((1, -2), abs=1e-4)


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(n_languages):
    codebook = build_codebook(n_languages)
    n_bits = codebook.shape[1]
    assert all(
        2 * (a != b).sum() > n_bits for a, b in itertools.combinations(codebook, 2)
    )
    model = LanguageModel(
        [], codebook, np.full(codebook.shape, 1 / n_bits), np.zeros(0), np.zeros(0)
    )
    for language, codeword in enumerate(codebook):
        assert (
            model.distances(codeword * (1 - 2 * np.eye(n_bits))).argmin(axis=1)
            == language
        ).all()


def test_language_identification_on_held_out_and_edge_case_texts(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_language_text(rng, lang, 40), lang)
        for i, lang in enumerate([*LANGUAGE_SYLLABLES] * 20)
    ]
    rows += [
        rows[0],
        (90, None, "aa"),
        (91, "123", "zz"),
        (92, "word", None),
        (None, "ka", "aa"),
    ]
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert model.languages == list(LANGUAGE_SYLLABLES)

    held_out = [
        generate_language_text(rng, lang, 8).upper() for lang in LANGUAGE_SYLLABLES
    ]
    minority_prefix_text = f"{generate_language_text(rng, 'aa', 3000)} {generate_language_text(rng, 'bb', 30_000)}"
    mixed_texts = [
        f"{generate_language_text(rng, 'aa', n)} {generate_language_text(rng, 'bb', 400 - n)}"
        for n in range(100, 300, 2)
    ]
    texts = [*held_out, minority_prefix_text, *EDGE_CASE_TEXTS, *mixed_texts]
    predictions = evaluate_per_document(spark, texts, model.identify("text"))
    assert [(row.lang_pred, row.ambiguous) for row in predictions[:4]] == [
        (lang, False) for lang in (*LANGUAGE_SYLLABLES, "bb")
    ]
    for text, row in zip(texts, predictions):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1 and (row.score < 0.6 or not row.ambiguous)
    assert (
        0
        < sum(row.ambiguous for row in predictions[-len(mixed_texts) :])
        < len(mixed_texts) / 2
    )

    docs = create_documents_df(spark, [held_out[0], None, "42"])
    assert (
        filter_identified_languages(docs, model).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_language_identification_does_not_truncate_long_texts(spark):
    model = fit_language_model(
        table(spark, [(1, "kato mi", "aa"), (2, "vorsul", "bb")], LABELLED_SCHEMA)
    )
    texts = ["kato mi " * n + "vorsul " * 2 * n for n in (1, 1 << 17)]
    short, long = evaluate_per_document(spark, texts, model.identify("text"))
    assert long.lang_pred == "bb" and long.score == pytest.approx(short.score, abs=1e-7)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_language_model_handles_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert evaluate_per_document(spark, ["word"], model.identify("text")) == [
        (*expected, False)
    ]
    filtered = filter_identified_languages(
        create_documents_df(spark, ["word", "ß", None, "", "42"]), model
    )
    assert sorted(row.text for row in filtered.collect()) == ["word", "ß"]


def generate_quality_example(rng, index):
    words = generate_words(rng, rng.randint(30, 200))
    low_quality_variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        [word for word in words[:6] for _ in range(20)],
    )
    return (
        (" ".join(words), 1)
        if index % 4
        else (" ".join(rng.choice(low_quality_variants)), 0)
    )


def test_quality_scores_on_held_out_and_edge_case_texts(spark):
    rng = random.Random(2)
    texts, targets = zip(*(generate_quality_example(rng, i) for i in range(400)))
    labels = [
        *enumerate(targets[:300]),
        (0, 0),
        (300, None),
        (None, 1),
        (999, 0),
        (400, 0),
    ]
    docs = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS], (0, texts[0]), (None, "lost")
    )
    model = fit_quality_model(docs, table(spark, labels, "doc_id long, quality int"))
    scores = evaluate_per_document(
        spark, [*texts[300:], *EDGE_CASE_TEXTS], model.score("text")
    )
    assert [int(score >= 0.5) for score in scores[:100]] == list(targets[300:])
    assert all(0 <= score <= 1 for score in scores) and scores[100] == scores[101]


@pytest.mark.parametrize(("labels", "lean"), [([], 0), ([(0, 1)], 1), ([(0, 0)], -1)])
def test_quality_and_toxicity_models_handle_zero_or_one_class(spark, labels, lean):
    docs = create_documents_df(spark, ["some words"])
    labels = table(spark, labels, "doc_id long, mark int")
    (score,) = evaluate_per_document(
        spark, ["other"], fit_quality_model(docs, labels, "mark").score("text")
    )
    assert np.sign(score - 0.5) == lean
    predictions = evaluate_per_document(
        spark, ["other"], fit_toxicity_model(docs, labels, "mark").assess("text")
    )
    assert predictions == [(max(lean, 0), max(lean, 0), lean > 0)]


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(3)
    features = rng.random((6000, 3)) < 0.3
    ranks = np.searchsorted(
        [1.0, 2.5, 4.0], features @ [0.0, 1.5, 3.0] + rng.logistic(size=6000)
    )
    indices = Ragged(np.nonzero(features)[1], sizes_to_offsets(features.sum(axis=1)))
    weights, thresholds = fit_cumulative_link(
        indices, ranks, np.ones(6000), 3, penalty=0.0
    )
    assert weights == pytest.approx([0.0, 1.5, 3.0], abs=0.2)
    assert thresholds == pytest.approx([1.0, 2.5, 4.0], abs=0.2)


def test_repeated_insult_increases_toxicity_grade(spark):
    rng = random.Random(5)
    grades = rng.choices([0, 0, 1, 2], k=300)
    texts = [
        " ".join([*generate_words(rng, 40), *[INSULTS[1][0]] * grade])
        for grade in grades
    ]
    labels = table(spark, enumerate(grades[:250]), "doc_id long, toxic int")
    model = fit_toxicity_model(create_documents_df(spark, texts), labels)
    assert (
        evaluate_per_document(spark, texts[250:], model.assess("text")["grade"])
        == grades[250:]
    )


def test_toxicity_severity_on_held_out_padded_and_edge_case_texts(spark):
    rng = random.Random(4)
    grades = rng.choices([0, 0, 0, 1, 3], k=500)
    texts = [
        " ".join([*generate_words(rng, 60), rng.choice(INSULTS.get(grade, ["fine"]))])
        for grade in grades
    ]
    labels = [
        *enumerate(grades[:400]),
        (0, grades[0]),
        (400, None),
        (None, 3),
        (500, 0),
    ]
    docs = create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS], (0, texts[0]))
    model = fit_toxicity_model(docs, table(spark, labels, "doc_id long, toxic int"))
    assert list(model.grades) == [0, 1, 3] and model.thresholds[0] < model.thresholds[1]

    padding = " ".join(generate_words(rng, 30_000))
    held_out = [*texts[400:], padding, f"{padding} ROTFIEND!", *EDGE_CASE_TEXTS]
    expected = [*grades[400:], 0, 3, *[0] * len(EDGE_CASE_TEXTS)]
    predictions = evaluate_per_document(spark, held_out, model.assess("text"))
    assert [(row.grade, row.toxic) for row in predictions] == [
        (grade, grade > 0) for grade in expected
    ]
    assert [row.severity for row in predictions] == pytest.approx(expected, abs=0.25)
