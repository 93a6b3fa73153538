"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmine.llm.columns import ascii_lower

_URL_PARTS_PATTERN = "://([^/?#]*+)([^?#]*+)[?]?([^#]*+)"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# Percent-encoded unreserved characters: letters, digits and "-._~" (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ''."""
    return ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``, or '' if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical ``host/path?query`` form, or null if it has no host.

    Drops the scheme, user info, port, fragment, tracking parameters and the host's outer dots.
    Decodes unreserved characters, resolves ``.`` and ``..`` segments and sorts query parameters.
    """
    url = F.translate(F.trim(url), "\t\r\n", "")
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1), ":[0-9]*+$", ""
    )
    host = F.btrim(ascii_lower(_normalize_percent_encoding(host)), F.lit("."))
    query_params = F.filter(
        F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(query_params), "&"), "(?s)^(?=.)", "?"
    )
    return F.when(
        host != "",
        F.concat(
            host, _normalize_path(_normalize_percent_encoding(path_of(url))), query
        ),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the hex digits of other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_digits = F.substring(chunk, 2, 2)
        rest = F.substr(chunk, F.lit(4))
        upper_escape = F.concat(F.lit("%"), F.translate(hex_digits, "abcdef", "ABCDEF"))
        return (
            F.when(
                chunk.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_digits).cast("string"), rest),
            )
            .when(chunk.rlike("^%[0-9A-Fa-f]{2}"), F.concat(upper_escape, rest))
            .otherwise(chunk)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _normalize_path(path: Column) -> Column:
    """Remove empty and ``.`` segments and resolve ``..``, processing the path from right to left."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        is_parent_ref = segment == ".."
        skip_count = acc.owed
        next_skip_count = F.when(is_parent_ref, skip_count + 1).otherwise(
            F.greatest(skip_count - 1, F.lit(0))
        )
        extended_path = F.concat(F.lit("/"), segment, acc.path)
        next_path = F.when(is_parent_ref | (skip_count > 0), acc.path).otherwise(
            extended_path
        )
        return F.struct(next_skip_count.alias("owed"), next_path.alias("path"))

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    trailing_slash = F.when(path.rlike(r"(^|/[.]{0,2})\z"), "/").otherwise("")
    initial_acc = F.struct(F.lit(0).alias("owed"), trailing_slash.alias("path"))
    return F.aggregate(F.reverse(segments), initial_acc, merge_segment).path
