"""Parse published blocklists using only Spark SQL expressions. A file may mix these formats:

- ``ads.example`` or ``example.org/ads/`` is a block rule, optionally prefixed with ``*.`` or ``.``;
- ``0.0.0.0 a.example b.example`` (hosts file syntax) is one block rule per hostname;
- ``||ads.example^`` or ``||example.org/ads/`` is a block rule, or an allow rule after ``@@``;
- ``https://example.org/page?id=1`` blocks only that URL.

All rules also match subdomains. Patterns with wildcards, options or element selectors cannot be
expressed as rules. They are reported as unsupported, since approximating them would block clean pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.url_filter import UrlList
from reelmine.plans.scratch import materialize

# The quantifier bounds match the maximum host and path lengths of a rule.
_HOST_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_.-]{0,252}+(?<!\.)"
_PATH_PATTERN = r"/[^\s?#*^$|]{0,2047}+"
_COMMENT_PATTERN = r"^(?:[#!\[]|\z)"
_PLAIN_RULE_PATTERN = (
    rf"^(?:\*?\.)?(?=[^/.]*+\.)({_HOST_PATTERN}(?:{_PATH_PATTERN})?)\z"
)
_ANCHORED_RULE_PATTERN = rf"^(?:@@)?\|\|({_HOST_PATTERN}(?:{_PATH_PATTERN}\z)?)\^?\z"
_FULL_URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*+://[^\s/?#*^|][^\s*^|]*+\z"
# Sinkhole addresses that hosts files map blocked names to, and local hostnames to ignore in them.
_SINKHOLE_ADDRESS_PATTERN = r"^(?:0\.0\.0\.0|127\.0\.0\.1|::1?)\s++"
_LOCAL_HOSTNAMES = ("localhost.localdomain", "0.0.0.0")


def parse_url_list(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into one ``line, kind, entry, verdict`` row per entry.

    ``kind`` is 'rule' or 'url'. A line with no entries produces one row with a null entry and verdict
    and the kind 'comment' or 'unsupported'. Null and blank lines count as comments, duplicate lines
    are preserved, and other columns are ignored.
    """
    stripped = F.col("bare")

    def extract_as_array(pattern: str) -> Column:
        return F.array(F.regexp_extract(stripped, pattern, 1))

    def is_blocked_host(name: Column) -> Column:
        return (
            name.rlike(rf"^{_HOST_PATTERN}\z")
            & name.contains(".")
            & ~name.isin(*_LOCAL_HOSTNAMES)
        )

    hosts = F.filter(
        F.split(F.regexp_replace(stripped, _SINKHOLE_ADDRESS_PATTERN, ""), r"\s+"),
        is_blocked_host,
    )
    entries = (
        F.when(stripped.rlike(_SINKHOLE_ADDRESS_PATTERN), hosts)
        .when(
            stripped.rlike(_ANCHORED_RULE_PATTERN),
            extract_as_array(_ANCHORED_RULE_PATTERN),
        )
        .when(
            stripped.rlike(_PLAIN_RULE_PATTERN), extract_as_array(_PLAIN_RULE_PATTERN)
        )
        .when(stripped.rlike(_FULL_URL_PATTERN), F.array(stripped))
    )
    has_entry = F.col("entry").isNotNull()
    kind = (
        F.when(
            has_entry,
            F.when(stripped.rlike(_FULL_URL_PATTERN), "url").otherwise("rule"),
        )
        .when(stripped.rlike(_COMMENT_PATTERN), "comment")
        .otherwise("unsupported")
    )
    verdict = F.when(
        has_entry, F.when(stripped.startswith("@@"), "allow").otherwise("block")
    )
    without_comment = F.regexp_replace(F.coalesce("line", F.lit("")), r"(?s)\s#.*", "")
    return (
        lines.select(
            "line", F.btrim(without_comment, F.lit(" \t\r\ufeff")).alias("bare")
        )
        .withColumn("entry", F.explode_outer(entries))
        .select("line", kind.alias("kind"), "entry", verdict.alias("verdict"))
    )


def read_url_list(spark: SparkSession, path: str) -> tuple[UrlList, DataFrame]:
    """Read a text file, directory or glob, and return its ``UrlList`` and unsupported lines."""
    parsed_df = materialize(
        parse_url_list(spark.read.text(path).selectExpr("value AS line"))
    )
    url_list = UrlList(
        rules=parsed_df.where("kind = 'rule'").selectExpr("entry AS rule", "verdict"),
        blocked=parsed_df.where("kind = 'url'").selectExpr("entry AS url"),
    )
    return url_list, parsed_df.where("kind = 'unsupported'").select("line")
