import pytest

from sessioncast.llm.queries import URL_RULES, url_verdicts
from sessioncast.llm.url_filter import Rule, filter_urls
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, physical_plan

SCHEMA = "url string, unwanted boolean"

# All URLs and labels here are synthetic.
URL_PARSE_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("a.net/x", "", "", None, "allow"),
    ("http://A.Ü.NET/X?q=/#f", "a.Ü.net", "/X", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/y", "a.net", "", None, "allow"),
    ("://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    (
        "http://m.example.net/en/1#a?b",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    (
        "x\n://example.com/de/\nhttp://b.org/fr/",
        "example.com",
        "/de/\nhttp://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    (
        "http://b.org/fr/" + "x/" * 50_000,
        "b.org",
        "/fr/" + "x/" * 50_000,
        "org/fr/",
        "allow",
    ),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = make_df(spark, SCHEMA, *((url, None) for url, *_ in URL_PARSE_CASES * 2))
    verdicts_df = filter_urls(
        with_conflicting_columns(
            pages_df, "shape", "host", "template", "purity", "rule"
        ),
        URL_RULES,
    )
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "shape"),
        [(*r, "clutter") for r in URL_PARSE_CASES * 2],
    )


@pytest.fixture
def learned(spark, at_either_size):
    slugs = sorted(set(generate_text(1, 400).split()))
    pages = [
        *((f"shop.test/item/{n}", n == 0) for n in range(40)),
        *((f"shop.test/tag/{slug}/feed", True) for slug in slugs[:30]),
        *(
            (f"shop.test/{branch}/{n}", True)
            for branch in ("ads", "promo", "deals", "offers")
            for n in range(3)
        ),
        *((f"other.test/ads/{n}", True) for n in range(3)),
        *((f"other.test/news/{n}", False) for n in range(20)),
        *(
            (f"shop.test/{path}", None)
            for path in ("item/777", "tag/unseen/feed", "ads/777", "promo/777")
        ),
        *((f"shop.test/help/{n}", None) for n in range(5)),
        ("once.test/bad", True),
    ]
    pages_df = make_df(
        spark, SCHEMA, *((f"https://{url}", label) for url, label in pages)
    )
    verdict_rows = filter_urls(
        pages_df, [Rule("allow", "shop.test", "/promo/7")]
    ).collect()
    return {row.host + row.path: (row.template, row.verdict) for row in verdict_rows}


def test_templates_propagate_labels_to_unlabelled_pages(learned):
    assert learned["shop.test/item/777"] == ("/item/*", "allow")
    assert learned["shop.test/tag/unseen/feed"] == ("/{unwanted}/*/feed", "block")
    assert learned["shop.test/help/1"] == ("/help/*", "allow")
    # Three labels are too few to block a branch unless pooled with labels from similar branches.
    assert learned["other.test/ads/1"] == ("/ads/*", "allow")
    assert learned["shop.test/ads/777"] == ("/{unwanted}/*", "block")
    assert learned["shop.test/promo/777"] == ("/{unwanted}/*", "allow")
    assert learned["once.test/bad"] == ("/*", "allow")


def test_significantly_different_branches_are_not_merged(spark):
    unwanted_counts = {"a": 100, "b": 100, "c": 55}
    pages = [
        (f"http://h.test/{branch}/{n}", n < num_unwanted)
        for branch, num_unwanted in unwanted_counts.items()
        for n in range(100)
    ]
    row = filter_urls(make_df(spark, SCHEMA, *pages)).where("path = '/c/1'").first()
    host_rate = (255 + 4 * 0.2) / 304
    assert (row.template, row.verdict) == ("/c/*", "allow")
    assert row.purity == pytest.approx((55 + 4 * host_rate) / 104)


def test_empty_input_returns_no_verdicts(spark):
    assert_rows(filter_urls(make_df(spark, SCHEMA)), [])


def test_classifies_all_sample_pages_without_python_udfs(spark, small_sample):
    verdicts_df = url_verdicts(spark, small_sample)
    assert not any(
        keyword in physical_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    pages_df = spark.read.parquet(f"{small_sample}/pages.parquet")
    assert_rows(verdicts_df.select("page_id"), pages_df.select("page_id").collect())
    rule_verdicts = {(rule.host + rule.path, rule.verdict) for rule in URL_RULES}
    assert {
        (row.rule, row.verdict) for row in verdicts_df.collect() if row.rule
    } <= rule_verdicts
