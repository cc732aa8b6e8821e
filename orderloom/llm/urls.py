"""URL filtering using pattern rules indexed by their rarest literal token.

A rule has the form ``host/path``. It matches that host and all its subdomains, with the rule's path
as a prefix. ``*`` matches any characters within the host or the path, and ``^`` matches a token
boundary: ``*^casino^*`` matches ``my-casino.example`` but not ``casinoroyale.example``.

Each URL is joined only to the rules indexed by one of its tokens, and only those regexes are
evaluated, so the cost per URL does not grow with the total number of rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    struct,
    translate,
    when,
)

from orderloom.distributed.joins import salted_join
from orderloom.sources.staging import stage

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = r"[a-z0-9]+"
# A rule token is literal if neither a wildcard nor the open end of a path prefix can extend it.
LITERAL_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
TOKEN_BOUNDARY_PATTERN = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL as the fallback join key for rules without a literal token.
CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the winning ``rule`` and its ``verdict`` per page.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The matching
    rule with the highest priority wins, with ties going to the longest rule, then to ``block``. If
    none matches, ``rule`` is null and the verdict is ``default``. Duplicate pages are preserved.

    Args:
        pages: ``page_id`` and ``url``. Other columns are ignored.
        rules: ``rule``, ``verdict`` and ``priority``. Rows with a null in any of them are ignored.
    """
    urls = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    urls = stage(urls.groupBy(urls.columns).agg(count("*").alias("repeats")))
    host_path = concat("host", "path")
    tokens = urls.withColumn(
        "token", explode(_extract_tokens(host_path, TOKEN_PATTERN))
    )
    candidates = salted_join(
        tokens, index_rules(rules, tokens), "token", scatter_by="page_id"
    )
    precedence = struct(
        "priority", length("rule"), col("verdict") == "block", "rule", "verdict"
    )
    matches = candidates.where(regexp_like(host_path, col("regex")))
    matches = matches.select(*urls.columns, precedence.alias("best"))
    return (
        urls.unionByName(matches, allowMissingColumns=True)
        .groupBy(urls.columns)
        .agg(F.max("best").alias("best"))
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its literal ``token`` found in the fewest URLs."""
    rules = rules.select("rule", "verdict", "priority").dropna()
    normalized_rule = when(col("rule").contains("/"), col("rule")).otherwise(
        concat("rule", lit("/"))
    )
    rule_tokens = stage(
        rules.withColumn(
            "token", explode(_extract_tokens(normalized_rule, LITERAL_TOKEN_PATTERN))
        )
    )
    token_counts = url_tokens.groupBy("token").agg(count("*").alias("n_urls"))
    sort_key = struct(coalesce("n_urls", lit(0)), -length("token"), "token")
    return stage(
        salted_join(rule_tokens, token_counts, "token", "left", scatter_by="rule")
        .groupBy(rules.columns)
        .agg(F.min(sort_key)["token"].alias("token"))
        .withColumn("regex", _rule_to_regex(col("rule")))
    )


def _rule_to_regex(rule: Column) -> Column:
    """Convert a rule to a regex that matches against the concatenated host and path."""
    host_regex = _wildcard_to_regex(
        _ascii_lower(regexp_extract(rule, r"^[^/]*", 0)), "[^/]*"
    )
    path = regexp_extract(rule, r"(?s)/.*", 0)
    path_regex = when(path == "", r"(?:/|\z)").otherwise(_wildcard_to_regex(path, ".*"))
    return concat(lit(r"(?s)\A(?:[^/]*\.)?"), host_regex, path_regex)


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.+?$|()\[\]{}]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(TOKEN_BOUNDARY_PATTERN))
    return replace(with_boundaries, lit("*"), lit(wildcard))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), URL_PARTS_PATTERN, group
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    tokens = regexp_extract_all(_ascii_lower(text), lit(pattern), 0)
    return array_append(array_distinct(tokens), CATCH_ALL_TOKEN)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
