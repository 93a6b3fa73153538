"""Check URL rules and blocklists against brute-force matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelmine.llm.bloom import BLOOM_BYTES, BloomFilter
from reelmine.llm.url_filter import UrlList, drop_blocked, classify_urls
from reelmine.llm.urls import canonical_url
from tests.helpers import assert_rows, configured, rows, watching_tables
from tests.llm.corpus import get_physical_plan, runs_python, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
RULES = {
    "org/": "allow",
    "Example.org/es/": "block",
    "example.org/en/1": "block",
    "io": "block",
}


def _make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA)


def _brute_force_rule_match(url, rules):
    _, scheme_sep, rest = (url or "").partition("://")
    address = rest.replace("#", "?").partition("?")[0] if scheme_sep else ""
    host, slash, path = address.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (len(rule), len(domain), rule)
        for rule in rules
        for domain, sep, prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(sep + prefix)
    ]
    return host, path, max(matches)[2] if matches else None


@pytest.mark.parametrize(
    "filter_bytes", [BLOOM_BYTES.default, 1], ids=["roomy", "overfull"]
)
def test_longest_rule_matches_despite_bloom_false_positives(spark, filter_bytes):
    rng = random.Random(0)

    def make_address(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "É"], k=rng.randint(1, max_labels))
        )
        return (
            host
            + "/"[: (n := rng.randint(0, max_path_chars))]
            + "".join(rng.choices("xY/", k=n))
        )

    candidates = (make_address(3, 3) for _ in range(150))
    rules = {
        rule: rng.choice(["allow", "block"]) for rule in candidates if len(rule) > 2
    }
    urls = [
        f"http://{make_address(5, 6)}{rng.choice(['', '?q=/x', '#x://a/'])}"
        for _ in range(1500)
    ]
    urls = [url.replace("a", "A") if n % 3 else url for n, url in enumerate(urls)]
    with configured(spark, {BLOOM_BYTES.key: filter_bytes}):
        actual = sorted(
            classify_urls(
                _make_pages_df(spark, urls), UrlList.of(spark, rules)
            ).collect()
        )
    expected = [_brute_force_rule_match(url, rules) for url in urls]
    assert [(row.host, row.path, row.rule) for row in actual] == expected
    assert all(row.verdict == rules.get(row.listed_as, "allow") for row in actual)
    assert 300 < sum(row.rule is not None for row in actual) < 1400


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(120_000).selectExpr(
        "'key ' || id AS key", "id < 20000 AS is_listed"
    )
    bloom = BloomFilter.of(keys.where("is_listed"))
    probed = bloom.with_column(
        keys, "passes", lambda might_contain: might_contain(F.col("key"))
    )
    hit_counts = dict(rows(probed.where("passes").groupBy("is_listed").count()))
    assert len(bloom.table.first().bits) == 40_000
    assert hit_counts[True] == 20_000 and 0 < hit_counts[False] < 300


def test_large_bloom_filter_is_not_inlined_in_plan_or_copied_per_row(
    spark, monkeypatch
):
    pages = spark.range(5_000).selectExpr(
        "'http://a.' || if(id % 10 = 0, 'io', 'net') AS url"
    )
    for bytes_per_key in (2, 1 << 20):
        monkeypatch.setattr("reelmine.llm.bloom._BYTES_PER_KEY", bytes_per_key)
        plan = get_physical_plan(
            allowed := drop_blocked(pages, UrlList.of(spark, RULES))
        )
        assert (
            len(re.findall(r"transform\(array\(\w*Subquery", plan)) == 2
            and len(plan) < 200_000
        )
        assert allowed.count() == 4_500


def test_canonical_url_normalizes_variants(spark):
    expected = {
        "HTTP://user:pw@Shop.Example.COM.:8080": "shop.example.com/",
        " https://a.io/x/./y/../%7ez//w%2f%e9": "a.io/x/~z/w%2F%E9",
        "https://a.io?b=2&utm_source=n&a=%41&#top": "a.io/?a=A&b=2",
        "ftp://%41.io/../../a/b/..?gclid=1": "a.io/a/",
        "http://a.io/A%2e%2E/%2e%2e/%/c\t/": "a.io/%/c/",
        "http:///nowhere": None,
        "a.io/x": None,
        None: None,
    }
    actual = _make_pages_df(spark, expected).select("url", canonical_url(F.col("url")))
    assert dict(actual.collect()) == expected


def test_rules_override_url_blocklist_and_obfuscated_urls_match(spark):
    blocked_urls = ["https://a.net/bad?y=1&x=2", "http://a.org/bad", None, "no address"]
    expected = {
        "http://A.net:80/good/../%62ad?x=2&y=1#z": (None, "a.net/bad?x=2&y=1", "block"),
        "http://a.net/bad": (None, None, "allow"),
        "http://a.org/bad": ("org/", "org/", "allow"),
        "http://me@www.example.org.:81/%65s/": (None, "example.org/es/", "block"),
        "http://www.example.org/en/17": (
            "example.org/en/1",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("org/", "org/", "allow"),
        "http://a.io": ("io", "io", "block"),
    }
    captured_dfs = []
    with watching_tables(lambda df, _: captured_dfs.append(df)):
        url_list = UrlList.of(spark, RULES, _make_pages_df(spark, blocked_urls))
        classified = classify_urls(_make_pages_df(spark, expected), url_list)
    assert {
        row.url: (row.rule, row.listed_as, row.verdict) for row in classified.collect()
    } == expected
    assert not any(
        map(runs_python, [classified, *captured_dfs])
    ) and "HashJoin" in get_physical_plan(captured_dfs[-1])


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    long_url = "http://" + "a." * 50_000 + "example.org/es/" + "x/" * 20_000
    urls = [None, "", "example.org/es/", "://", "x://?#", long_url, long_url]
    pages = with_conflicting_columns(
        _make_pages_df(spark, urls).withColumn("page_id", F.lit(None))
    )
    pages = pages.selectExpr(
        "*", "1 AS host", "2 AS hits", "3 AS page", "4 AS key", "5 AS Verdict"
    )
    url_list = UrlList.of(spark, RULES)
    classified = classify_urls(pages, url_list).select(
        F.length("host"), "rule", "verdict", "hits", "key"
    )
    blocked = (100_011, "example.org/es/", "block", 2, 4)
    assert_rows(classified, [(0, None, "allow", 2, 4)] * 5 + [blocked] * 2)
    assert_rows(drop_blocked(pages, url_list), pages.collect()[:5])
    assert classify_urls(pages.limit(0), url_list).count() == 0
    assert drop_blocked(pages, UrlList.of(spark, {}), default="block").count() == 0


@pytest.mark.parametrize(
    "rules", [{"org/": "maybe"}, {"/path": "block"}, {"a.org/?q": "block"}]
)
def test_rejects_invalid_rule(spark, rules):
    with pytest.raises(ValueError, match="not a host and path"):
        UrlList.of(spark, rules)
