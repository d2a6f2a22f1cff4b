"""Predefined corpus reports. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally import storage
from velotally.frames import create_small_df
from velotally.llm import bpe, quality, url_filters
from velotally.llm.decontamination import find_benchmark_items
from velotally.llm.jaccard import jaccard_components
from velotally.llm.language_id import identify_languages, train_language_filters
from velotally.llm.repeated_passages import remove_repeated_passages
from velotally.llm.shingles import Similarity
from velotally.llm.token_counts import count_tokens
from velotally.llm.token_store import read_token_store, write_token_store
from velotally.sources.tables import Tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512

# (host, path, verdict) rules that take precedence over the URL patterns.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained with a 25% holdout."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    filters = train_language_filters(docs.where("NOT held_out"))
    return identify_languages(docs, filters, keep=["doc_id", "held_out"])


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset and checksum."""
    path = storage.new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    write_token_store(
        _read_documents(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    stored_tokens = read_token_store(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the highest-coverage match."""
    benchmark = Tables(spark, data_dir).read("benchmark")
    best_match = F.get("matches", 0)
    return find_benchmark_items(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        best_match["item_id"].alias("item_id"),
        F.size("matches").cast("long").alias("n_items"),
    )


QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(content, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, unnest(range(place, place + 3)) AS covered
    FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
stop_words AS (SELECT unnest({sorted(quality.STOP_WORDS)}) AS word),
spellings AS (SELECT word FROM stop_words UNION SELECT upper(word[1]) || word[2:] FROM stop_words),
counts AS (
    SELECT *, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT covered) FROM repeated r WHERE r.doc_id = t.doc_id)
               AS n_repeat_words,
           (SELECT count(*) FROM placed p JOIN spellings USING (word) WHERE p.doc_id = t.doc_id)
               AS n_stop_words,
           len(regexp_extract_all(content, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(content, '[0-9]')) AS n_digits,
           len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses
    FROM texts t)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM (SELECT *, concat_ws(',',
          if(n_words < 50, 'length', NULL),
          if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
          if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
          if(10 * n_symbols > n_words, 'symbols', NULL),
          if(100 * n_stop_words < 3 * n_words, 'stop_words', NULL),
          if(10 * n_capitals > 3 * word_chars, 'capitals', NULL),
          if(10 * n_digits > 3 * word_chars, 'digits', NULL),
          if(10 * n_dup_lines > 4 * n_lines, 'repeated_lines', NULL),
          if(10 * n_bullets > 9 * n_lines, 'bullet_lines', NULL),
          if(10 * n_ellipses > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
      FROM counts)"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and whether it passes the default rules."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded text."""
    docs = _read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    return bpe.encode(docs, tokenizer_path, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
               AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)),
classes AS (
    SELECT doc_id, size, min(doc_id) OVER (PARTITION BY content) AS class_id
    FROM (SELECT doc_id, count(*) AS size,
                 sha256(string_agg(shingle, chr(10) ORDER BY shingle)) AS content
          FROM shingles GROUP BY doc_id)),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN classes a ON a.doc_id = one JOIN classes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
       coalesce(class_id, doc_id) AS class_id
FROM reachable LEFT JOIN classes USING (doc_id) GROUP BY ALL"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), Similarity(width=4, threshold=0.85)
    )


URL_VERDICTS_SQL = rf"""
WITH sites(site_host, site_path, verdict) AS (VALUES {", ".join(map(str, SITE_RULES))}),
patterns(part, pattern, verdict) AS (VALUES {", ".join(map(str, url_filters.COMMON_PATTERNS))}),
urls AS (
    SELECT page_id, coalesce(url, '') AS address,
           {_lower_sql("regexp_extract(address, '://([^/?#]*)', 1)")} AS host,
           regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
fitting AS (
    SELECT page_id, true AS is_site, site_host || site_path AS name, verdict
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site_host) AND path ^@ site_path
    UNION ALL
    SELECT page_id, false, pattern, verdict
    FROM urls JOIN patterns ON regexp_matches(
        {_lower_sql("CASE part WHEN 'host' THEN host WHEN 'path' THEN path ELSE address END")},
        '(?s)' || if(pattern ^@ '|', '^', '')
            || regexp_escape(trim(pattern, '|')).replace('\*', '.*').replace('\^', '(^|$|[\W_])')
            || if(ends_with(pattern, '|'), '$', ''))),
winners AS (
    SELECT DISTINCT ON (page_id) * FROM fitting
    ORDER BY is_site DESC, length(name) DESC, verdict DESC, name DESC)
SELECT page_id, host, path, if(is_site, name, NULL) AS rule,
       coalesce(verdict, 'allow') AS verdict, if(NOT is_site, name, NULL) AS pattern
FROM urls LEFT JOIN winners USING (page_id)"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to the common patterns."""
    return url_filters.evaluate_urls(
        Tables(spark, data_dir).read("pages"),
        create_small_df(spark, SITE_RULES, url_filters.SITE_RULE_SCHEMA),
        create_small_df(
            spark, url_filters.COMMON_PATTERNS, url_filters.PATTERN_RULE_SCHEMA
        ),
    )


REPORTS = (
    predicted_languages,
    stored_token_checksums,
    benchmark_contamination,
    quality_verdicts,
    bpe_round_trip,
    repeated_passage_removal,
    document_token_counts,
    near_duplicate_components,
    url_verdicts,
)
