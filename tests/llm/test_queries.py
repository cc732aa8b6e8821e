"""Tests for the corpus queries and the pipeline on full tables."""

import random
import zlib

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from orderloom.distributed.jobs import run_concurrently
from orderloom.llm import queries
from orderloom.llm.queries import read_table
from orderloom.llm.secret_scan import PATTERNS
from orderloom.llm.toxicity import fit_toxicity_model
from orderloom.sources.staging import stage
from tests.comparing import assert_matches_definition
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table

EXACT_QUERIES = [
    queries.url_verdicts,
    queries.embedding_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
]
LEARNED_OR_SAMPLED_QUERIES = [
    queries.document_languages,
    queries.quality_scores,
    queries.source_mix,
    queries.secret_findings,
    queries.toxicity_grades,
    queries.benchmark_leaks,
]


def find_contaminated_doc_ids(docs, spark, data_dir):
    benchmark_texts = [
        row.text for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    return {
        row.doc_id for row in docs if any(text in row.text for text in benchmark_texts)
    }


def has_secrets(docs):
    return any(
        pattern.search(row.text) for row in docs for pattern, _ in PATTERNS.values()
    )


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_definition(spark, medium_shop, query):
    assert_matches_definition(query(spark, medium_shop), medium_shop, query.__name__)


def test_language_id_accuracy_on_held_out_documents(spark, medium_shop):
    docs = read_table(spark, medium_shop, "documents")
    pdf = queries.document_languages(spark, medium_shop).join(docs, "doc_id").toPandas()
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98


def test_quality_recall_per_class_on_held_out_documents(spark, medium_shop):
    labels = read_table(spark, medium_shop, "labels")
    pdf = queries.quality_scores(spark, medium_shop).join(labels, "doc_id").toPandas()
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in pdf.doc_id
    ]
    is_correct = (pdf.predicted == pdf.quality)[pdf.held_out]
    assert is_correct.groupby(pdf.quality).mean().min() > 0.9


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_shop
):
    docs, labels = (
        read_table(spark, large_shop, name) for name in ("documents", "labels")
    )
    held_out = col("doc_id") % 4 == 0
    flagged = (
        fit_toxicity_model(docs, labels.where(~held_out))
        .assess("text")["toxic"]
        .cast("int")
    )
    scored = docs.join(labels.where(held_out), "doc_id").select(
        "toxic", flagged.alias("flagged")
    )
    flag_rates = dict(scored.groupBy("toxic").avg("flagged").collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_flags_every_verbatim_benchmark_match_as_contaminated(spark, medium_shop):
    docs = read_table(spark, medium_shop, "documents").collect()
    rows = queries.benchmark_leaks(spark, medium_shop).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    verbatim_ids = find_contaminated_doc_ids(docs, spark, medium_shop)
    assert len(rows) == len(docs) and verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) < 1.25 * len(verbatim_ids)


def test_each_pipeline_stage_has_expected_effect(spark, medium_shop):
    dfs = [read_table(spark, medium_shop, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        dfs.append(stage(transform(spark, dfs[-1], medium_shop)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, identified, deduped, decontaminated, redacted, mixed = (
        df.collect() for df in dfs
    )

    assert len(identified) > 0.99 * len(raw)
    assert (
        0.8 * len(raw)
        < len({row.text for row in deduped})
        == len(deduped)
        < len(identified)
    )
    assert find_contaminated_doc_ids(
        deduped, spark, medium_shop
    ) and not find_contaminated_doc_ids(decontaminated, spark, medium_shop)
    assert len(redacted) == len(decontaminated) > 0.95 * len(deduped)
    assert has_secrets(decontaminated) and not has_secrets(redacted)
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert {row[:-1] for row in mixed} < set(redacted) and {
        row.copy for row in mixed
    } == {0, 1, 2}
    words_in, words_out = (
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    )
    assert words_out == pytest.approx(words_in, rel=0.05)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, small_shop):
    clean_text = " ".join(generate_words(random.Random(1), 80))
    rows = [(i, text, None, "web", None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(doc_id, clean_text, "aa", None, 0) for doc_id in (20, 20, 21, None)]
    docs = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    filtered = docs
    for _, transform in filter_stages:
        filtered = stage(transform(spark, filtered, small_shop))
    assert filtered.dtypes == docs.dtypes
    expected = [
        (i, text) for i, text, *_ in rows[:-3] if any(map(str.isalpha, text or ""))
    ]
    assert sorted(row[:2] for row in filtered.collect()) == expected
    assert {row.key for row in mix_stage(spark, filtered, small_shop).collect()} == {
        "extra"
    }


def test_invalid_utf8_is_read_as_replacement_characters(spark, small_shop, tmp_path):
    # Synthetic, deliberately corrupted text containing a fake credential.
    page = b"caf\xe9 au lait \xff token=abcdEFGH12345678 " * 8
    corrupt_pages = [page, page + b"\xe2\x82"]
    sanitized_pages = [text.decode(errors="replace").encode() for text in corrupt_pages]
    for folder, texts in {"broken": corrupt_pages, "mended": sanitized_pages}.items():
        extra = spark.createDataFrame(
            list(enumerate(texts, 900_000)), "doc_id long, text binary"
        )
        extra = extra.withColumn("text", col("text").cast("string"))
        for name in ("documents", "labels", "benchmark"):
            df = read_table(spark, small_shop, name)
            df = df.unionByName(extra, True) if name == "documents" else df
            df.write.parquet(f"{tmp_path}/{folder}/{name}.parquet")

    def results_match(query):
        actual, expected = (
            query(spark, f"{tmp_path}/{folder}") for folder in ("broken", "mended")
        )
        return sorted(actual.collect()) == sorted(expected.collect())

    jobs = [
        *LEARNED_OR_SAMPLED_QUERIES,
        queries.near_duplicates,
        queries.repeated_passages,
    ]
    assert run_concurrently(spark, results_match, jobs) == dict.fromkeys(jobs, True)


def test_empty_tables_produce_empty_results(spark, small_shop, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        read_table(spark, small_shop, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    jobs = [*EXACT_QUERIES, *LEARNED_OR_SAMPLED_QUERIES, corpus_pipeline.run]
    results = run_concurrently(
        spark, lambda job: job(spark, str(tmp_path)).collect(), jobs
    )
    assert not any(results.values())
