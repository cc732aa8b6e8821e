"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the full output of the previous stage and fits any model it needs on those
rows. All stages preserve the input columns and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import drop_leaks, find_benchmark_leaks
from orderloom.llm.language import fit_language_model, filter_identified_languages
from orderloom.llm.minhash import drop_near_duplicates, group_near_duplicates
from orderloom.llm.mixing import apply_mix, plan_mix, round_robin_weights
from orderloom.llm.queries import SOURCE_WEIGHTS, read_table
from orderloom.llm.secret_scan import (
    fit_secret_scanner,
    redact_secrets,
    samples_from_corpus,
)
from orderloom.session import build_session
from orderloom.sources.staging import release, releasing_shuffles, stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The model is fitted on the ``lang`` labels. If all are null, no text is considered ambiguous.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Drop rows with a null id."""
    return drop_near_duplicates(
        docs, group_near_duplicates(docs, shingle_words=5, min_percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item from the benchmark table in ``sf_dir``."""
    return drop_leaks(
        docs, find_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for affected documents. No rows are dropped."""
    return redact_secrets(docs, fit_secret_scanner(samples_from_corpus(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document 0-3 times, indexed by ``copy``."""
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, transform in STAGES:
            previous_docs, docs = docs, stage(transform(spark, docs, sf_dir))
            release(previous_docs)
    return docs


def main() -> None:
    """Build a training mix from the input documents and write it to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder of the documents and benchmark tables")
    parser.add_argument("output", help="folder to create for the mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
