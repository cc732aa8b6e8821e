"""Tests for the CSV dialect against Python's csv module. The edge-case strings are synthetic."""

import csv
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.sources.csv_files import MISSING_TOKENS, read_csv, write_csv
from orderloom.sources.profile import export_profile
from orderloom.sources.schemas import EXPORT_COLUMNS
from tests.comparing import assert_same_rows
from tests.conftest import session_options
from tests.marketplaces import generate_dirty_rows, write_csv_exports

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "\n\nblank\n\nlines\n",
    " padded ",
    " ",
    "\ttab",
    "back\\slash\\",
    'slash\\"quote',
    "#comment",
    "são sa\N{COMBINING TILDE}o \U0001f600",
    "long, " * 2_000,
]
COLUMNS = {"text": "string", "n": "int"}
SMALL_PARTITIONS_CONFIG = {"spark.sql.files.maxPartitionBytes": "97"}


@pytest.fixture(params=[{}, SMALL_PARTITIONS_CONFIG], ids=["whole", "split"])
def either_split(spark, request):
    with session_options(spark, request.param):
        yield


def read_written_rows(folder):
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return [tuple(row.values()) for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_preserves_edge_case_text(spark, tmp_path, either_split, line_end):
    rows = [(text, n) for n, text in enumerate(EDGE_CASE_TEXTS)]
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([COLUMNS, *rows])
    assert_same_rows(read_csv(spark, f"{tmp_path}/t.csv", COLUMNS).collect(), rows)


def test_write_preserves_edge_case_text(spark, tmp_path):
    rows = [(text, n) for n, text in enumerate([*EDGE_CASE_TEXTS, "N/A", None])]
    write_csv(spark.createDataFrame(rows, "text string, n int"), str(tmp_path))
    assert_same_rows(
        read_written_rows(tmp_path), [(text or "", str(n)) for text, n in rows]
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), COLUMNS, missing_tokens=()).collect(), rows
    )


def test_write_formats_booleans_timestamps_numbers_and_nulls(
    spark, tmp_path, either_session
):
    dst_gap_ts = datetime(2024, 3, 30, 23, 30)
    row = (True, False, dst_gap_ts, Decimal("0.00"), 12345678.91, 2e-4, 1e7, None)
    ddl = "a boolean, b boolean, c timestamp_ntz, d decimal(38,2), e double, f double, g double"
    write_csv(spark.createDataFrame([row], f"{ddl}, h boolean"), str(tmp_path))
    assert read_written_rows(tmp_path) == [
        (
            "True",
            "False",
            "2024-03-30 23:30:00",
            "0.00",
            "12345678.91",
            "0.0002",
            "10000000.0",
            "",
        )
    ]


def test_resolves_columns_by_name_and_reads_missing_tokens_as_null(
    spark, tmp_path, either_split
):
    header = "\N{BYTE ORDER MARK}n,extra,text"
    lines = [header, "1,x,007", "oops,x, NA", ",,", '2,x,""', "3.0,x,Null"]
    lines += [f"4,x,{token}" for token in MISSING_TOKENS]
    (tmp_path / "t.csv").write_text("\n".join(lines), encoding="utf-8")
    expected = [("007", 1), (" NA", None), (None, None), (None, 2), ("Null", 3)]
    df = read_csv(spark, f"{tmp_path}/t.csv", COLUMNS)
    assert_same_rows(df.collect(), expected + [(None, 4)] * len(MISSING_TOKENS))


def test_ignores_unnamed_and_duplicate_extra_columns(spark, tmp_path, either_split):
    (tmp_path / "t.csv").write_text(",a b,a b,text,n\n" + '0,x,y,"two\nlines",1\n' * 9)
    assert (
        read_csv(spark, f"{tmp_path}/t.csv", COLUMNS).collect()
        == [("two\nlines", 1)] * 9
    )


def test_missing_column_raises_unless_optional(spark, tmp_path):
    (tmp_path / "t.csv").write_text("text\nabc\n")
    with pytest.raises(ValueError, match="lacks the columns n"):
        read_csv(spark, f"{tmp_path}/t.csv", COLUMNS)
    assert read_csv(spark, f"{tmp_path}/t.csv", COLUMNS, optional=["n"]).first() == (
        "abc",
        None,
    )


def test_reads_part_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a 1.csv").write_text("text,n\n1,2\n")
    (tmp_path / "b+%.csv").write_bytes(b"n,more,text\r\n3,x,4\r\n")
    (tmp_path / "empty.csv").touch()
    assert sorted(read_csv(spark, str(tmp_path), COLUMNS).collect()) == [
        ("1", 2),
        ("4", 3),
    ]


def test_large_file_is_split_across_partitions_when_multiline_is_disabled(
    spark, tmp_path
):
    lines = ["n,text", *(f'{n},"one, line"' for n in range(400))]
    (tmp_path / "t.csv").write_bytes("\r\n".join(lines).encode())
    with session_options(spark, SMALL_PARTITIONS_CONFIG):
        df = read_csv(
            spark, f"{tmp_path}/t.csv", COLUMNS, multiline=False, numbered=True
        )
        rows = df.select("*", spark_partition_id().alias("task")).collect()
    sorted_rows = sorted(rows, key=lambda row: row.source_position)
    assert [row[:2] for row in sorted_rows] == [("one, line", n) for n in range(400)]
    assert len({row.task for row in rows}) > 3


@pytest.mark.parametrize(
    ("start", "first_rows"),
    [
        ('a,text,b,n\n5" disk,"two\nlines",3" x,7\n', [("two\nlines", 7)]),
        ('\na,text,b,n\n,"two\nlines",,7\n', [("two\nlines", 7)]),
        ("a,text,b,n\n   \n", [(None, None)]),
    ],
    ids=["stray_quotes", "blank_first_line", "line_of_spaces"],
)
def test_parsed_rows_are_independent_of_partition_size(
    spark, tmp_path, either_split, start, first_rows
):
    (tmp_path / "t.csv").write_text(start + "x,plain,y,1\n" * 30)
    rows = read_csv(spark, f"{tmp_path}/t.csv", COLUMNS).collect()
    assert_same_rows(rows, first_rows + [("plain", 1)] * 30)


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_reads_all_rows_with_mixed_line_endings(spark, tmp_path, header_end):
    records = '1,plain\r\n2,"a,\r\nb"\r\n\r\n3,\r\n' + '1,plain\n2,"a,\r\nb"\n\n3,\n'
    (tmp_path / "t.csv").write_bytes(f"n,text{header_end}{records * 5}".encode())
    rows = read_csv(spark, f"{tmp_path}/t.csv", COLUMNS).collect()
    assert_same_rows(rows, [("plain", 1), ("a,\r\nb", 2), (None, 3)] * 10)


def test_unescaped_quotes_do_not_merge_rows(spark, tmp_path, either_split):
    (tmp_path / "t.csv").write_text('text,n\n5" disk,1\nplain,2\n3" disk,3\n')
    expected = [('5" disk', 1), ("plain", 2), ('3" disk', 3)]
    assert_same_rows(read_csv(spark, f"{tmp_path}/t.csv", COLUMNS).collect(), expected)


def test_profile_reports_row_null_and_character_counts(spark, tmp_path):
    tables = generate_dirty_rows()
    del tables["order_updates"], tables["sellers"], tables["products"]
    expected = []
    for table, rows in tables.items():
        for i, (column, dtype) in enumerate(EXPORT_COLUMNS[table].items()):
            values = [str(row[i]) for row in rows if i < len(row)]
            non_null = [value for value in values if value not in ("", *MISSING_TOKENS)]
            n_chars = sum(map(len, non_null)) if dtype == "string" else None
            expected.append(
                (table, column, len(rows), len(rows) - len(non_null), n_chars)
            )
    assert_same_rows(
        export_profile(spark, write_csv_exports(tmp_path, tables)).collect(), expected
    )
