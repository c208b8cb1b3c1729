"""Column expressions for parsing URLs and extracting URL aliases from HTML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.documents import lower_ascii

_URL_PARTS_PATTERN = r"(?s)^(.*?://)([^/?#]*)([^?#]*)([^#]*)"
_SCHEME, _HOST, _PATH, _QUERY = 1, 2, 3, 4
# Comments and scripts are matched only to skip their contents.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_TARGET_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET_PATTERN = (
    r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\scontent\s*=\s*["']?"""
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]+)"""
)


def url_host(url: Column) -> Column:
    """Return the lowercase host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_part(url, _HOST))


def url_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _part(url, _PATH)


def url_resource_key(url: Column) -> Column:
    """Build a resource key from the host, path and query, or null if there is no host."""
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.when(
        url_host(url) != "", F.concat(url_host(url), path, _part(url, _QUERY))
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Extract ``(source, target)`` URLs for each canonical link and meta refresh in ``html``."""
    tags = F.array_remove(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_HEAD_TAGS_PATTERN)),
        "",
    )
    targets = (
        F.regexp_extract("tag", pattern, 1)
        for pattern in (_CANONICAL_TARGET_PATTERN, _REFRESH_TARGET_PATTERN)
    )
    return (
        pages.select(
            F.col("url").cast("string").alias("source"), F.explode(tags).alias("tag")
        )
        .select(
            "source", F.regexp_replace(F.concat(*targets), "&amp;", "&").alias("target")
        )
        .filter("target <> ''")
        .withColumn("target", _resolve_url(F.col("target"), F.col("source")))
        .withColumn("target", _remove_dot_segments(F.col("target")))
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _resolve_url(link: Column, base: Column) -> Column:
    origin = F.concat(_part(base, _SCHEME), _part(base, _HOST))
    path = url_path(base)
    base_dir = F.concat(F.regexp_extract(path, "(?s)^(.*)/", 1), F.lit("/"))
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"),
            F.concat(_part(base, _SCHEME), F.substr(link, F.lit(3))),
        )
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when(link.startswith("#"), base)
        .otherwise(F.concat(origin, base_dir, link))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin(".", "./"), path)
            .when(
                segment.isin("..", "../"), F.regexp_replace(path, "(?<=/)[^/]*/$", "")
            )
            .otherwise(F.concat(path, segment))
        )

    segments = F.regexp_extract_all(url_path(url), F.lit("[^/]+/?|/"), 0)
    path = F.aggregate(segments, F.lit(""), apply_segment)
    return F.concat(_part(url, _SCHEME), _part(url, _HOST), path, _part(url, _QUERY))
