"""Text expressions for company descriptions and URLs."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def full_description(short_column: str, long_column: str) -> Column:
    """Concatenate both descriptions with a space. Return null if either is null, leaving no text to classify."""
    return F.concat(F.col(short_column), F.lit(" "), F.col(long_column))


def topic_regex(patterns: Iterable[str]) -> str:
    """Build a regex that matches any of ``patterns``, case-insensitive for ASCII letters."""
    return "(?i)" + "|".join(f"(?:{pattern})" for pattern in patterns)


def matches_topic(text: Column, patterns: Iterable[str]) -> Column:
    """Return whether ``text`` contains a match for any of ``patterns``, or null if ``text`` is null."""
    return text.rlike(topic_regex(patterns))


def first_topic_match(text: Column, patterns: Iterable[str]) -> Column:
    """Extract the first substring of ``text`` that matches any of ``patterns``, preserving its case."""
    return F.regexp_substr(text, F.lit(topic_regex(patterns)))


def register_topic_function(
    spark: SparkSession, name: str, patterns: Iterable[str]
) -> None:
    """Register the topic predicate as the temporary SQL function ``name(description)``."""
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a valid function name")
    escaped_regex = topic_regex(patterns).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(description STRING) RETURNS BOOLEAN "
        f"RETURN description RLIKE '{escaped_regex}'"
    )


def fold_case(text: Column | str) -> Column:
    """Case-fold by uppercasing then lowercasing, so spellings such as ``ß`` and ``SS`` compare equal."""
    # The intermediate replace also prevents the optimizer from simplifying lower(upper(x)) to lower(x).
    return F.lower(F.replace(F.upper(text), F.lit("ẞ"), F.lit("SS")))


def web_host(url: str) -> Column:
    """Extract the host from a URL, stripping the scheme, ``www.``, port and path. Return null if it is empty."""
    lowercase_url = F.translate(
        F.trim(url), string.ascii_uppercase, string.ascii_lowercase
    )
    host = F.regexp_extract(lowercase_url, r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1)
    return F.nullif(host, F.lit(""))
