"""Threshold-based document quality rules, compiled into one projection of built-in functions.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and count only if they
contain a word. Nothing is shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import passthrough_columns, unique_column_name

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS, _CAPITALS, _DIGITS = "#*$%&|<>", r"\p{Lu}", "0-9"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]"
_ELLIPSES = ("...", "…")

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be this by are at an from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par sur au pas avec il ne ce
    de la que el en y a los se del las un por con no una su para es al lo como más
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class Rule(NamedTuple):
    """A quality rule that bounds the count ``measure``, or its ratio to the count ``per``.

    Both bounds are inclusive. If the denominator is zero, the ratio is null and the rule passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.03),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.3),
    Rule("digits", "n_digits", "word_chars", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def _values_with_duplicate_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values with a duplicate key. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return _let(
            F.transform(sorted_values, key),
            lambda keys: F.filter(
                sorted_values,
                lambda _, i: (keys[i] == F.get(keys, i - 1))
                | (keys[i] == F.get(keys, i + 1)),
            ),
        )

    return _let(F.sort_array(values), keep_adjacent_duplicates)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Trigrams are first compared as packed integers: a 32-bit hash followed by the position. Only the
    few with a duplicate hash are serialized as ``"one two three position"`` to rule out collisions.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def pack_trigram(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(position)), 32).bitwiseOR(position)

    def serialize(packed_trigram: Column) -> Column:
        position = packed_trigram.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.concat_ws(" ", *get_trigram(position), position.cast("string"))

    def get_word_positions(trigram: Column) -> Column:
        start = F.substring_index(trigram, " ", -1).cast("int")
        return F.array(start, start + 1, start + 2)

    packed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
    candidates = F.transform(
        _values_with_duplicate_key(packed, lambda n: F.shiftright(n, 32)), serialize
    )
    repeated = _values_with_duplicate_key(
        candidates, lambda trigram: F.substring_index(trigram, " ", 3)
    )
    positions = F.flatten(F.transform(repeated, get_word_positions))
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _keep_characters(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[^{characters}]++", "")


def _words(text: Column) -> Column:
    """Split text into ``_WORD_PATTERN`` matches. A single-character split is twice as fast."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _quality_counts(stop_words: Collection[str]) -> Column:
    """Build a struct of all ``COUNT_COLUMNS`` from the ``text`` column."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return F.exists(F.lit(list(_ELLIPSES)), F.btrim(line, F.lit(" \t\r")).endswith)

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(_keep_characters(marks, _SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_capitals": F.length(_keep_characters(marks, _CAPITALS)),
            "n_digits": F.length(_keep_characters(marks, _DIGITS)),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    text_parts = F.struct(
        _words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        _keep_characters(text, _SYMBOLS + _CAPITALS + _DIGITS).alias("marks"),
    )
    return _let(text_parts, compute_counts)


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    failures = []
    for rule in rules:
        if rule.measure not in COUNT_COLUMNS or rule.per not in (None, *COUNT_COLUMNS):
            raise ValueError(
                f"Rule {rule.name} must use the counts {', '.join(COUNT_COLUMNS)}"
            )
        value = F.try_divide(
            counts[rule.measure], counts[rule.per] if rule.per else F.lit(1)
        )
        out_of_bounds = (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))
        failures.append(F.when(out_of_bounds, rule.name))
    return F.array_compact(F.array(*failures).cast("array<string>"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``COUNT_COLUMNS``, ``failed_rules`` and ``kept`` (no rule failed).

    Null or empty text has zero for every count, so by default it fails only the length rule. Pass
    custom ``stop_words`` for languages other than the four covered by ``STOP_WORDS``.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    an empty result. An output column replaces a ``keep`` column of the same name.
    """
    counts_col = unique_column_name(docs, "counts")
    failed = _failed_rules(F.col(counts_col), rules)
    return docs.withColumn(counts_col, _quality_counts(stop_words)).select(
        *passthrough_columns(keep, (*COUNT_COLUMNS, "failed_rules", "kept")),
        f"{counts_col}.*",
        failed.alias("failed_rules"),
        (F.size(failed) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    failed = _let(
        _quality_counts(stop_words), lambda counts: _failed_rules(counts, rules)
    )
    return docs.where(F.size(failed) == 0)
