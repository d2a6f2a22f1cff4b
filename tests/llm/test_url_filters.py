import random
import re

import pytest

from tests.llm.corpus import collect_sorted_by_id
from tests.support import force_multi_partition_shuffles, collect_sorted_tuples
from velotally.frames import create_small_df
from velotally.llm import queries
from velotally.llm.url_filters import (
    COMMON_PATTERNS,
    PATTERN_RULE_SCHEMA,
    SITE_RULE_SCHEMA,
    candidate_rules,
    evaluate_urls,
)


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def matches_pattern(pattern, text):
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    body = "".join(
        wildcards.get(c, re.escape(c))
        for c in pattern.removeprefix("|").removesuffix("|")
    )
    anchored = r"\A" * pattern.startswith("|") + body + r"\Z" * pattern.endswith("|")
    return re.search(anchored, lower(text), re.DOTALL)


def reference_url_verdict(url, site_rules, pattern_rules):
    url = url or ""
    host_and_path = re.split("[?#]", url.partition("://")[2])[0]
    host = lower(host_and_path.partition("/")[0])
    path = "".join(host_and_path.partition("/")[1:])
    parts = {"host": host, "path": path, "url": url}
    matching_rules = [
        (True, len(h + p), verdict, h + p)
        for h, p, verdict in site_rules
        if ("." + host).endswith("." + h) and path.startswith(p)
    ] + [
        (False, len(p), verdict, p)
        for part, p, verdict in pattern_rules
        if matches_pattern(p, parts[part])
    ]
    is_site_rule, _, verdict, rule = max(
        matching_rules, default=(False, 0, "allow", None)
    )
    return (
        host,
        path,
        rule if is_site_rule else None,
        verdict,
        None if is_site_rule else rule,
    )


def tables(spark, urls, site_rules, pattern_rules):
    return (
        create_small_df(spark, enumerate(urls), "page_id long, url string"),
        create_small_df(spark, site_rules, SITE_RULE_SCHEMA),
        create_small_df(spark, pattern_rules, PATTERN_RULE_SCHEMA),
    )


def collect_url_verdicts(spark, urls, site_rules, pattern_rules):
    return [
        tuple(row[1:])
        for row in collect_sorted_by_id(
            evaluate_urls(*tables(spark, urls, site_rules, pattern_rules))
        )
    ]


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/x?q#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://a.net/x.com/de/?u=b://c": ("a.net", "/x.com/de/", None, "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://É.casino-win.com/en/": ("É.casino-win.com", "/en/", None, "block"),
        "http://roads.net/casino": ("roads.net", "/casino", None, "allow"),
        "http://adult-education.net": ("adult-education.net", "", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(
        spark, list(expected), queries.SITE_RULES, COMMON_PATTERNS
    )
    assert [row[:4] for row in rows] == list(expected.values())


def test_indexed_lookup_matches_brute_force_reference(spark):
    rng = random.Random(3)

    def random_string(tokens, max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(1, max_tokens)))

    tokens = ["a", "b", "ab", "1", ".", "/", "-", "\\", "$"]
    verdicts = ["allow", "block"]
    urls = ["x://" + random_string([*tokens, "A", "?", "\n"], 9) for _ in range(400)]
    site_rules = [
        (random_string("ab.", 3), rng.choice(["", "/", "/a"]), rng.choice(verdicts))
        for _ in range(9)
    ]
    pattern_rules = [
        (
            rng.choice(["host", "path", "url"]),
            random_string([*tokens, *"*^^|"], 6),
            rng.choice(verdicts),
        )
        for _ in range(150)
    ]
    with force_multi_partition_shuffles(spark):
        rows = collect_url_verdicts(spark, urls, site_rules, pattern_rules)
    assert rows == [
        reference_url_verdict(url, site_rules, pattern_rules) for url in urls
    ]


def test_wildcards_avoid_catastrophic_backtracking(spark):
    urls = ["x://h/" + "a/" * 50_000 + suffix for suffix in ("", "z")]
    pattern_rules = [
        ("path", "^*/a*a*a*a*z|", "block"),
        ("url", "a*a*a*a*a*q", "block"),
    ]
    assert [row[3] for row in collect_url_verdicts(spark, urls, [], pattern_rules)] == [
        "allow",
        "block",
    ]


def test_candidate_rules_join_only_on_rarest_token(spark):
    urls = ["x://common.net/"] * 20 + ["x://rare.net/", "x://common.net/rare"]
    candidates_df = candidate_rules(
        *tables(spark, urls, [], [("url", "^common^*^rare^", "block")])
    )
    assert collect_sorted_tuples(candidates_df, "url", "token") == [
        (urls[-1], "rare"),
        (urls[-2], "rare"),
    ]


def test_ignores_incomplete_rules_and_rejects_unknown_verdicts(spark):
    site_rules = [(None, "/", "block"), ("b.net", None, "block"), ("a.net", "/", None)]
    rows = collect_url_verdicts(
        spark, ["x://a.net/", "x://b.net"], site_rules, [("host", None, "block")]
    )
    assert [row[3] for row in rows] == ["allow", "block"]
    with pytest.raises(Exception, match="allow or block"):
        collect_url_verdicts(spark, ["x://a.net/"], [("a.net", "/", "deny")], [])


def test_url_verdicts_match_reference_on_sample_data(spark, medium_dir):
    urls = [
        row.url
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{medium_dir}/pages.parquet")
        )
    ]
    assert [
        tuple(row[1:])
        for row in collect_sorted_by_id(queries.url_verdicts(spark, medium_dir))
    ] == [
        reference_url_verdict(url, queries.SITE_RULES, COMMON_PATTERNS) for url in urls
    ]
