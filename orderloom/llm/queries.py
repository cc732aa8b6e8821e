"""Queries that run each corpus operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from orderloom.llm.decontamination import find_benchmark_leaks
from orderloom.llm.embeddings import group_similar_vectors
from orderloom.llm.language import fit_language_model
from orderloom.llm.minhash import group_near_duplicates
from orderloom.llm.mixing import plan_mix, round_robin_weights
from orderloom.llm.quality import fit_quality_model
from orderloom.llm.secret_scan import (
    PATTERN_KINDS,
    fit_secret_scanner,
    samples_from_corpus,
)
from orderloom.llm.substrings import remove_repeated_passages
from orderloom.llm.toxicity import fit_toxicity_model
from orderloom.llm.urls import apply_url_rules
from orderloom.sources.literals import create_literal_df

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Keywords that flag a host as advertising, adult, gambling or spam. Site rules take precedence.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.3
# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a host ``pattern``."""
    rules = [
        {"rule": rule, "verdict": verdict, "priority": 1}
        for rule, verdict in SITE_RULES.items()
    ]
    rules += [
        {"rule": f"*^{w}^*", "verdict": "block", "priority": 0}
        for w in BLOCKED_HOST_WORDS
    ]
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, rules, "rule string, verdict string, priority int"),
    )
    rule = col("rule")
    is_site_rule = col("rule").isin(*SITE_RULES)
    return verdicts.withColumns(
        {"rule": when(is_site_rule, rule), "pattern": when(~is_site_rule, rule)}
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    prediction = fit_language_model(docs.where(~held_out)).identify("text")
    docs = docs.select("doc_id", held_out.alias("held_out"), prediction.alias("found"))
    return docs.select("doc_id", "held_out", "found.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret counts, spans and a span digest per document, without exposing the values.

    Spans cover the whole match, so an assignment span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    scanner = fit_secret_scanner(samples_from_corpus(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    scan_result = scanner.scan("text", with_names=True)
    return docs.select("doc_id", scan_result["spans"].alias("spans")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label, linking pairs with cosine similarity of at least 0.93."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected severity, grade and toxic flag for each document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents, linking pairs with word-bigram Jaccard similarity of at least 80%."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, shingle_words=2, min_percent=80)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and maximum item overlap."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n"), F.max("overlap").alias("most")
    )
    return docs.join(leak_stats, docs.doc_id == leak_stats.doc_id, "left").select(
        docs.doc_id,
        leak_stats.n.isNotNull().alias("contaminated"),
        coalesce(leak_stats.n, lit(0)).alias("n_items"),
        coalesce(leak_stats.most, lit(0.0)).alias("overlap"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a text digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalized = trim(regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
