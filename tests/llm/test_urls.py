"""Tests for URL filtering rules against manually derived verdicts."""

from orderloom.llm.urls import index_rules, apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpora import table

RULE_SCHEMA = "rule string, verdict string, priority int"
PAGE_SCHEMA = "page_id long, url string"
RULES = [
    ("net/", "block", 1),
    ("net/", "block", 1),
    ("example.net/en/", "allow", 1),
    ("tie.example/a", "allow", 1),
    ("tie.example/*", "block", 1),
    ("*^casino^*", "block", 0),
    ("dl.example/*.exe", "block", 1),
    ("*trk*", "block", 0),
    ("Odd.example/(a+)[", "block", 1),
    (None, "block", 9),
]
EXPECTED_VERDICTS = {
    "https://WWW.Example.NET/en/1?x#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
    "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://É.example/a.net/": ("É.example", "/a.net/", None, "allow"),
    "http://tie.example/ab": ("tie.example", "/ab", "tie.example/*", "block"),
    "http://my-casino.example": ("my-casino.example", "", "*^casino^*", "block"),
    "http://casinos.example/casino": ("casinos.example", "/casino", None, "allow"),
    "http://casino.example.net/en/": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "ftp://dl.example/a\n/b.exe": (
        "dl.example",
        "/a\n/b.exe",
        "dl.example/*.exe",
        "block",
    ),
    "http://dl.example/bexe": ("dl.example", "/bexe", None, "allow"),
    "http://atrk1.example/": ("atrk1.example", "/", "*trk*", "block"),
    "http://odd.example/(a+)[1]": (
        "odd.example",
        "/(a+)[1]",
        "Odd.example/(a+)[",
        "block",
    ),
    "x://net/" + "a/" * 50_000: ("net", "/" + "a/" * 50_000, "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_best_matching_rule_determines_verdict(spark, either_scale):
    pages = [*enumerate(EXPECTED_VERDICTS), *[(None, "http://example.net/EN/")] * 2]
    verdicts = apply_url_rules(
        table(spark, pages, PAGE_SCHEMA), table(spark, RULES, RULE_SCHEMA)
    )
    assert_same_rows(
        verdicts.collect(),
        [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url in pages],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    expected = {"shop.example/cart/it": "cart", "*trk*": "", "ad*.example": "example"}
    rules = [(rule, "block", 0) for rule in expected]
    tokens = table(
        spark, zip(["example", ""] * 5 + ["shop", "shop", "cart"]), "token string"
    )
    index = index_rules(table(spark, rules, RULE_SCHEMA), tokens).select(
        "rule", "token"
    )
    assert dict(index.collect()) == expected


def test_handles_empty_rules_or_pages(spark):
    page = table(spark, [(1, "a://b/c")], PAGE_SCHEMA)
    no_rules = table(spark, [], RULE_SCHEMA)
    assert apply_url_rules(page, no_rules, "block").collect() == [
        (1, "b", "/c", None, "block")
    ]
    assert apply_url_rules(
        table(spark, [], PAGE_SCHEMA), table(spark, RULES, RULE_SCHEMA)
    ).isEmpty()
