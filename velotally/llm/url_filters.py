"""Allowing and blocking URLs by rule lists of any length, with built-in functions only.

Every rule becomes a regular expression and a list of tokens (runs of letters and digits) that a
URL must contain to match it. A rule is indexed under the one token that is rarest among the URLs.
A URL's tokens then fetch its few candidate rules by a join, and only these are evaluated.

Site rules ``(host, path, verdict)`` fit that host and its subdomains where the path starts with
theirs. Pattern rules ``(part, pattern, verdict)`` search the ``host``, the ``path`` or the whole
``url``, ignoring the case of A to Z. In a pattern, ``*`` is any text, ``^`` is an end of the part
or a character that is no letter or digit, and ``|`` as first or last character anchors it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import passthrough_columns, unique_column_name
from velotally.llm.steps import skew_safe_join
from velotally.storage import materialize

SITE_RULE_SCHEMA = "host string, path string, verdict string"
PATTERN_RULE_SCHEMA = "part string, pattern string, verdict string"

# A starter list: gambling, pill shops, adult sites, spam and advertising hosts, and pages without
# prose.
COMMON_PATTERNS = (
    ("host", "^casino^", "block"),
    ("host", "^poker^", "block"),
    ("host", "^bets^", "block"),
    ("host", "^pills^", "block"),
    ("host", "^viagra^", "block"),
    ("host", "^adult^", "block"),
    ("host", "^adult^education^", "allow"),
    ("host", "^porn^", "block"),
    ("host", "^xxx^", "block"),
    ("host", "^spam^", "block"),
    ("host", "^ads^", "block"),
    ("host", "^adserver^", "block"),
    ("path", "/wp-login.php|", "block"),
    ("path", "|/cart^", "block"),
    ("path", ".exe|", "block"),
    ("url", "?*^sessionid=", "block"),
)

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
_TOKEN_REGEX = "[a-z0-9]+"
# In a pattern, a run next to a wildcard or an open end may be only a part of a URL's token.
_WHOLE_TOKEN_REGEX = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])"
_SEPARATOR_REGEX = r"(?:\A|\z|[^a-z0-9])"
# The earliest fit of each piece between wildcards is as good as any other. An atomic group keeps
# to it, so the time is linear in a URL's length however many wildcards a pattern has.
_WILDCARD_REGEX = ")(?>.*?"
# Every URL has this token, which fetches the rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(url: Column) -> Column:
    return _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_REGEX, 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, _HOST_AND_PATH_REGEX, 2)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _normalize_rules(
    rules: DataFrame, name: Column, part: Column, regex: Column, outline: Column
) -> DataFrame:
    """Rules in their common form. Of two ``outcome`` values, the greater takes precedence."""
    verdict = F.col("verdict")
    blocks = F.when(verdict.isin("allow", "block"), verdict == "block").otherwise(
        F.raise_error(F.concat(F.lit("A verdict is allow or block, not "), verdict))
    )
    outcome = F.struct(
        (part == "site").alias("is_site"),
        F.length(name).alias("length"),
        blocks.alias("blocks"),
        name.alias("name"),
    )
    return rules.select(
        F.struct(
            outcome.alias("outcome"), part.alias("part"), regex.alias("regex")
        ).alias("rule"),
        F.regexp_extract_all(_ascii_lower(outline), F.lit(_WHOLE_TOKEN_REGEX), 0).alias(
            "tokens"
        ),
    )


def _compile_site_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    outline = F.concat(F.lit("|"), host, F.lit("|"), path)
    return _normalize_rules(
        rules.dropna(subset=["host", "verdict"]), name, F.lit("site"), regex, outline
    )


def _compile_pattern_rules(rules: DataFrame) -> DataFrame:
    pattern = F.col("pattern")
    part = F.when(F.col("part").isin("host", "path", "url"), F.col("part")).otherwise(
        F.raise_error(F.concat(F.lit("A part is host, path or url, not "), "part"))
    )
    body = _escape_regex(_ascii_lower(F.regexp_replace(pattern, r"\A\||\|\z", "")))
    for sign, meaning in ((r"\*", _WILDCARD_REGEX), (r"\^", _SEPARATOR_REGEX)):
        body = F.replace(body, F.lit(sign), F.lit(meaning))
    regex = F.concat_ws(
        "",
        F.lit(r"(?s)\A(?>"),
        F.when(~pattern.startswith("|"), _WILDCARD_REGEX),
        body,
        F.when(pattern.endswith("|"), r"\z"),
        F.lit(")"),
    )
    complete = rules.dropna(subset=["part", "pattern", "verdict"])
    return _normalize_rules(complete, pattern, part, regex, pattern)


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """One row per distinct rule, with its rarest token."""
    choices = rules.select("rule", F.explode_outer("tokens").alias("token")).fillna(
        _CATCH_ALL_TOKEN
    )
    frequencies = (
        url_tokens.join(choices, "token", "left_semi").groupBy("token").count()
    )
    rarity = F.struct(F.coalesce("count", F.lit(0)), "token")
    return (
        skew_safe_join(choices, frequencies, "token", "left")
        .groupBy("rule")
        .agg(F.min(rarity)["token"].alias("token"))
    )


def candidate_rules(
    urls: DataFrame, site_rules: DataFrame, pattern_rules: DataFrame
) -> DataFrame:
    """Each ``url`` and ``rule`` that are worth a regular expression, with their ``token``."""
    tokens = F.array_distinct(
        F.regexp_extract_all(_ascii_lower(F.col("url")), F.lit(_TOKEN_REGEX), 0)
    )
    url_tokens = urls.select(
        "url", F.explode(F.array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")
    )
    rules = _compile_site_rules(site_rules).unionByName(
        _compile_pattern_rules(pattern_rules)
    )
    return skew_safe_join(
        url_tokens, materialize(_build_rule_index(rules, url_tokens)), "token"
    )


def evaluate_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    pattern_rules: DataFrame,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Each page's ``host``, ``path`` and ``verdict``, with its site ``rule`` or ``pattern``.

    Site rules come before patterns, longer rules before shorter ones, and then blocking before
    allowing. A URL that nothing matches is allowed. One that is null or lacks ``://`` has an empty
    host and path. A rule's null path is empty; a rule with any other null is ignored.

    Every input row, repeated or without an id, gives one result row, and an empty table gives none.
    A result column replaces a kept column of the same name.
    """
    key = unique_column_name(pages, "address")
    best = unique_column_name(pages, "best")
    pages = pages.withColumn(key, F.coalesce(F.col("url").cast("string"), F.lit("")))
    url, part = F.col("url"), F.col("rule.part")
    subject = (
        F.when(part == "site", F.concat(_extract_host(url), _path(url)))
        .when(part == "host", _extract_host(url))
        .when(part == "path", _ascii_lower(_path(url)))
        .otherwise(_ascii_lower(url))
    )
    winners = (
        candidate_rules(
            pages.select(F.col(key).alias("url")), site_rules, pattern_rules
        )
        .where(F.regexp_like(subject, F.col("rule.regex")))
        .groupBy(url.alias(key))
        .agg(F.max("rule.outcome").alias(best))
    )
    outcome = F.col(best)
    results = {
        "host": _extract_host(F.col(key)),
        "path": _path(F.col(key)),
        "rule": F.when(outcome["is_site"], outcome["name"]),
        "verdict": F.when(outcome["blocks"], "block").otherwise("allow"),
        "pattern": F.when(~outcome["is_site"], outcome["name"]),
    }
    return skew_safe_join(pages, winners, key, "left").select(
        *passthrough_columns(keep, results),
        *(value.alias(name) for name, value in results.items()),
    )
