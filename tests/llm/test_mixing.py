"""Test source mixing against manually calculated targets."""

import math
import random
from collections import defaultdict

from orderloom.llm.mixing import (
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.comparing import assert_same_rows
from tests.conftest import NO_BROADCAST_CONFIG, session_options
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, source string"
MANY_PARTITIONS_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    # Sources are in code point order, with weights 1, 2, 3, 1, 2. "b" reaches its cap immediately,
    # and "é" after the excess is redistributed.
    sizes = {"B": 20_000, "a": 8_400, "b": 100, "é": 1_500, None: 6_000}
    targets = {"B": 6_240, "a": 12_480, "b": 300, "é": 4_500, None: 12_480}
    rows = [(0, None, "a"), (1, " \t", None)]
    for source, size in sizes.items():
        boundaries = [0, *sorted(rng.sample(range(1, size), size // 40)), size]
        for start, end in zip(boundaries, boundaries[1:]):
            rows.append((len(rows), "w\xa0w\x0b" * (end - start), source))
    docs = table(spark, [*rows, rows[5], (None, "no id", "a")], SCHEMA)
    plan = plan_mix(docs, round_robin_weights([1, 2, 3])).collect()

    assert sorted(row.doc_id for row in plan) == list(range(len(rows)))
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[rows[row.doc_id][2]].append(row)
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / sizes[source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], targets[source])
        }
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - targets[source]) < max(
            row.size for row in source_rows
        )
    with session_options(spark, MANY_PARTITIONS_CONFIG):
        assert_same_rows(
            plan_mix(docs.repartition(5), round_robin_weights([1, 2, 3])).collect(),
            plan,
        )


def test_apply_mix_replicates_full_rows_without_python_udfs(spark, capsys):
    docs = table(
        spark, [(1, "a b", "web"), (2, "c " * 90_000, "spam"), (3, "", "void")], SCHEMA
    )
    mixed = apply_mix(docs, plan_mix(docs, weights_by_name({"web": 1, "void": 5})))
    assert sorted(mixed.select("doc_id", "text", "key", "copy").collect()) == [
        (1, "a b", "extra", copy_index) for copy_index in range(3)
    ]
    mixed.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(table(spark, [], SCHEMA), round_robin_weights([1])).isEmpty()
