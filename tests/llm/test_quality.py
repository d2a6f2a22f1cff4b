import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    make_documents,
    random_prose,
    sample_texts,
)
from velotally.llm import queries
from velotally.llm.quality import Rule, drop_low_quality, evaluate_quality


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\x01 ", "1 ", "10 ", "\n", "\r\n", "é#", "\t"]
    texts = EDGE_CASE_TEXTS + ["a a a", "a a a a", "x\n \n \nx\nx "]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    rows = collect_sorted_by_id(evaluate_quality(make_documents(spark, texts)))
    assert [tuple(row[1:6]) for row in rows] == [
        reference_counts(text) for text in texts
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).select(F.col("id").cast("string").alias("word"))
    truncated_hash = F.shiftleft(F.xxhash64(F.lit("a"), F.lit("b"), "word"), 32)
    buckets_df = words_df.groupBy(truncated_hash).agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    _, word_a, word_b = buckets_df.where("one <> other").first()
    texts = [
        f"a b {word_a} a b {word_b}",
        f"a b {word_a} x a b {word_b} y a b {word_a}",
    ]
    assert [
        row.n_repeat_words
        for row in collect_sorted_by_id(evaluate_quality(make_documents(spark, texts)))
    ] == [0, 6]


def test_characters_are_counted_as_code_points_in_long_texts(spark):
    text = "é😀 \v\f" * 100_000 + "É𝐀A 4٤2 &&|"
    (row,) = evaluate_quality(make_documents(spark, [text])).collect()
    assert (row.n_capitals, row.n_digits) == (3, 2)
    assert tuple(row[1:6]) == reference_counts(text)


def test_each_rule_rejects_only_documents_that_violate_it(spark):
    valid_text = random_prose(random.Random(2), 80)
    words = valid_text.split()
    lines = [" ".join(words[i : i + 8]) for i in range(0, 80, 8)]
    invalid_text_by_rule = {
        "length": " ".join(words[:49]),
        "repeated_words": " ".join(words[:40] * 2),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": valid_text + " " + "#" * 9,
        "stop_words": " ".join(word + "x" for word in words),
        "capitals": " ".join(word.upper() if len(word) > 3 else word for word in words),
        "digits": " ".join(word + "12345" if len(word) > 3 else word for word in words),
        "repeated_lines": valid_text + "\nmenu" * 3,
        "bullet_lines": "\n".join(" • " + line for line in lines),
        "ellipsis_lines": "\n".join(line + "... " for line in lines),
    }
    docs = make_documents(
        spark, [valid_text, " ".join(words[:50]), *invalid_text_by_rule.values()]
    )
    failed_rules = [
        row.failed_rules for row in collect_sorted_by_id(evaluate_quality(docs))
    ]
    assert failed_rules == [[], [], *([name] for name in invalid_text_by_rule)]
    assert [row.doc_id for row in collect_sorted_by_id(drop_low_quality(docs))] == [
        0,
        1,
    ]


def test_custom_rules_have_inclusive_bounds_and_pass_undefined_ratios(spark):
    docs = make_documents(spark, ["# a", "## a", None])
    rules = [Rule("symbols", "n_symbols", "n_words", at_least=0.5, at_most=0.5)]
    assert [
        row.kept for row in collect_sorted_by_id(evaluate_quality(docs, rules))
    ] == [True, False, True]
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="must use the counts"):
        evaluate_quality(docs, [Rule("odd", "n_vowels")])


def test_report_matches_reference_on_sample_data(spark, small_dir):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, small_dir))
    assert [tuple(row[1:6]) for row in rows] == [
        reference_counts(text) for text in sample_texts()
    ]
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    quality_df = queries.quality_verdicts(spark, medium_dir).where("n_words >= 50")
    quality_df = quality_df.join(labels_df, "doc_id")
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
