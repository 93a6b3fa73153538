"""Allow or block pages by URL, using only Spark SQL expressions.

A list contains full URLs in canonical form and *rules* such as ``example.org/es/``, which match a
host, its subdomains and every path with that prefix. Each page URL is expanded into the few lookup
keys that could match an entry. A blocked Bloom filter built from the list prunes nearly all of them
within the row, so pages with no candidate match are never shuffled. The remaining keys are
hash-joined with the list, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.bloom import BloomFilter, Probe
from reelmine.llm.columns import ascii_lower, let
from reelmine.llm.urls import canonical_url, extract_host, path_of
from reelmine.plans.joins import lookup_join
from reelmine.plans.scratch import materialize

VERDICTS = ("allow", "block")

# The maximum host length allowed by DNS, and the maximum path length browsers commonly accept.
_MAX_RULE_HOST, _MAX_RULE_PATH = 253, 2048
# Key prefixes that distinguish full URLs and bare hosts from rules. No host or path contains them.
_WHOLE_URL, _BARE_HOST = "#", "?"
# Match types (the ``way`` field), in order of precedence.
_RULE_AS_WRITTEN, _LISTED_URL, _RULE_WHEN_CANONICAL = range(3)


class UrlList:
    """URL rules and blocked URLs, materialized once for reuse across DataFrames.

    ``rules`` has the columns ``rule`` and ``verdict``, and ``blocked`` has a ``url`` column. Null
    entries are ignored. If a rule is both allowed and blocked, blocking takes precedence.
    """

    def __init__(self, rules: DataFrame, blocked: DataFrame | None = None) -> None:
        rule = F.col("rule")
        host = ascii_lower(F.substring_index(rule, "/", 1))
        path = F.substr(rule, F.length(host) + 1)
        rules = rules.where(rule.isNotNull())
        is_valid = (
            F.length(host).between(1, _MAX_RULE_HOST)
            & (F.length(path) <= _MAX_RULE_PATH)
            & ~rule.rlike("[?#]")
            & F.col("verdict").isin(*VERDICTS)
        )
        if (
            invalid_row := rules.where(~is_valid.eqNullSafe(True))
            .select(rule, "verdict")
            .first()
        ):
            raise ValueError(
                f"not a host and path with a verdict from {VERDICTS}: {invalid_row}"
            )

        entries = rules.select(F.concat(host, path).alias("key"), "verdict")
        if blocked is not None:
            url_key = F.concat(F.lit(_WHOLE_URL), canonical_url(F.col("url")))
            entries = entries.union(blocked.select(url_key, F.lit("block")))
        self.entries = materialize(
            entries.groupBy("key").agg(F.max("verdict").alias("verdict"))
        )
        host_keys = rules.select(F.concat(F.lit(_BARE_HOST), host))
        self.filter = BloomFilter.of(self.entries.select("key").union(host_keys))
        length_aggs = (F.collect_set(F.length(part)) for part in (host, path))
        self._host_lengths, self._path_lengths = (
            F.lit(lengths).cast("array<int>")
            for lengths in rules.agg(*length_aggs).first()
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        rules: Mapping[str, str],
        blocked: DataFrame | None = None,
    ) -> UrlList:
        """Create a list from a ``{rule: verdict}`` mapping."""
        rule_map = F.create_map(
            *(F.lit(text) for item in rules.items() for text in item)
        )
        exploded_rules = F.explode(rule_map.cast("map<string, string>")).alias(
            "rule", "verdict"
        )
        return cls(spark.range(1, numPartitions=1).select(exploded_rules), blocked)

    def possible_hits(
        self, raw: Column, canonical: Column, might_contain: Probe
    ) -> Column:
        """Return a URL's candidate ``way, key`` structs that pass the Bloom filter probe."""
        without_query = F.substring_index(canonical, "?", 1)
        variants = F.array(
            _match_struct(_RULE_AS_WRITTEN, raw),
            _match_struct(
                _RULE_WHEN_CANONICAL, F.when(without_query != raw, without_query)
            ),
        )
        keys = F.array_append(
            F.flatten(
                F.transform(
                    variants, lambda variant: self._rule_keys(variant, might_contain)
                )
            ),
            _match_struct(_LISTED_URL, F.concat(F.lit(_WHOLE_URL), canonical)),
        )
        return F.filter(keys, lambda hit: hit.key.isNotNull() & might_contain(hit.key))

    def _rule_keys(self, variant: Column, might_contain: Probe) -> Column:
        """Build lookup keys by combining each host suffix that may have rules with each path prefix.

        Only host and path lengths that occur in the rules are tried.
        """
        host = F.substring_index(variant.key, "/", 1)
        path = F.substr(variant.key, F.length(host) + 1)
        dotted_host = F.concat(F.lit("."), host)
        host_lengths = F.filter(
            self._host_lengths,
            lambda n: (n <= F.length(host))
            & F.right(dotted_host, n + 1).startswith(".")
            & might_contain(F.concat(F.lit(_BARE_HOST), F.right(host, n))),
        )
        path_lengths = F.filter(self._path_lengths, lambda n: n <= F.length(path))

        def build_domain_keys(host_length: Column) -> Column:
            domain = F.right(host, host_length)
            return F.transform(
                path_lengths,
                lambda n: _match_struct(variant.way, F.concat(domain, F.left(path, n))),
            )

        return F.flatten(F.transform(host_lengths, build_domain_keys))


def classify_urls(
    pages: DataFrame, url_list: UrlList, default: str = "allow"
) -> DataFrame:
    """Add ``host, path, canonical_url, rule, listed_as, verdict`` based on the ``url`` column.

    ``rule`` is the longest rule matching the raw URL, with ties broken by the longer host, and its
    verdict is final. If none matches, the page is blocked when its canonical URL is listed. Failing
    that, the longest rule matching the canonical URL applies, and then ``default``. ``listed_as`` is
    the entry that determined the verdict.

    A URL that is null or lacks ``://`` gets an empty host and path and the default verdict. Each
    input row, including duplicates, produces one output row, so empty input gives empty output.
    """
    classified_df = _compute_verdicts(pages, url_list, default)
    added_cols = classified_df.columns[1:]
    replaced_cols = [name for name in pages.columns if name.lower() in added_cols]
    page = F.col("page").dropFields(*replaced_cols) if replaced_cols else F.col("page")
    return classified_df.withColumn("page", page).select("page.*", *added_cols)


def drop_blocked(
    pages: DataFrame, url_list: UrlList, default: str = "allow"
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    return (
        _compute_verdicts(pages, url_list, default)
        .where("verdict = 'allow'")
        .select("page.*")
    )


def _match_struct(match_type: Column | int, key: Column) -> Column:
    return F.struct(F.lit(match_type).alias("way"), key.alias("key"))


def _compute_verdicts(pages: DataFrame, url_list: UrlList, default: str) -> DataFrame:
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    url = F.col("page.url").cast("string")
    url_parts = F.struct(
        extract_host(url).alias("host"),
        path_of(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )

    def probe_url(might_contain: Probe) -> Column:
        def with_hits(parsed_url: Column) -> Column:
            variants = (
                F.concat(parsed_url.host, parsed_url.path),
                parsed_url.canonical_url,
            )
            return parsed_url.withField(
                "hits", url_list.possible_hits(*variants, might_contain)
            )

        return let(url_parts, with_hits)

    df = pages.select(F.struct("*").alias("page"))
    df = url_list.filter.with_column(df, "address", probe_url)
    # The generator blocks predicate pushdown, which would evaluate every probe a second time.
    probed_df = df.select("page", F.inline(F.array("address")))
    candidates_df = probed_df.where("size(hits) > 0")
    unmatched_df = probed_df.where("size(hits) = 0")
    resolved_df = lookup_join(
        candidates_df, _resolve_matches(candidates_df, url_list), "hits", "left"
    )
    return resolved_df.unionByName(unmatched_df, allowMissingColumns=True).selectExpr(
        "page",
        "host",
        "path",
        "canonical_url",
        f"if(way = {_RULE_AS_WRITTEN}, key, NULL) AS rule",
        f"if(way = {_LISTED_URL}, substr(key, 2), key) AS listed_as",
        f"coalesce(verdict, '{default}') AS verdict",
    )


def _resolve_matches(candidates_df: DataFrame, url_list: UrlList) -> DataFrame:
    """Return the best match per distinct ``hits`` array. A hot host's pages share only a few arrays."""
    lookup_keys = (
        candidates_df.select("hits").distinct().selectExpr("hits", "inline(hits)")
    )
    sort_keys = "way, -length(key), -length(substring_index(key, '/', 1))"
    return materialize(
        lookup_join(lookup_keys, url_list.entries.hint("shuffle_hash"), "key")
        .groupBy("hits")
        .agg(F.expr(f"min(struct({sort_keys}, key, verdict)) AS best"))
        .select("hits", "best.way", "best.key", "best.verdict")
    )
