"""Estimate the guesses needed to crack a password by an attacker who knows common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (USENIX Security 2016). Costs
are log10 guess counts, so they are additive across segments and finding the minimum-cost
segmentation is a shortest-path problem. Patterns may have any length. Within a long repeat or
keyboard walk, the search prunes start positions that can no longer be optimal.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import comb, inf, log10
from typing import NamedTuple

# Per-segment penalty for choosing among the five segment kinds.
SEGMENT_COST = log10(5)

# Well-known passwords and their stems, most common first.
COMMON_PASSWORDS = """
    password admin welcome letmein login iloveyou monkey dragon master abc football baseball
    sunshine princess shadow superman batman secret root hello freedom whatever trustno michael
    jordan jennifer hunter charlie thomas robert daniel jessica ashley soccer hockey starwars
    computer internet summer winter spring autumn love god money pass guest user test qazwsx
    orange banana apple cookie cheese pepper flower tiger purple silver ninja mustang access
    passwort hallo geheim bonjour soleil azerty hola amor
""".split()

_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")
_UNSHIFT_TRANSLATION = str.maketrans('~!@#$%^&*()_+{}|:"<>?', "`1234567890-=[]\\;',./")
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# US keyboard rows, each with the horizontal offset of its first key.
_KEY_ROWS = (
    ("`1234567890-=", 0.0),
    ("qwertyuiop[]\\", 1.5),
    ("asdfghjkl;'", 2.0),
    ("zxcvbnm,./", 2.5),
)
_KEY_POSITIONS = {
    key: (offset + column, row)
    for row, (keys, offset) in enumerate(_KEY_ROWS)
    for column, key in enumerate(keys)
}
_KEY_DIRECTIONS = {
    key + next_key: (next_x - x, next_y - y)
    for key, (x, y) in _KEY_POSITIONS.items()
    for next_key, (next_x, next_y) in _KEY_POSITIONS.items()
    if key != next_key and abs(next_x - x) <= 1 and abs(next_y - y) <= 1
}
_TURN_COST = log10(len(set(_KEY_DIRECTIONS.values())))

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})[-./]?"
# Date formats, each with the approximate number of dates it can represent.
_DATE_PATTERNS = (
    (re.compile(_YEAR), 200),
    (re.compile(f"{_DAY_AND_MONTH}[0-9]{{2}}"), 366 * 100),
    (re.compile(_DAY_AND_MONTH + _YEAR), 366 * 200),
    (re.compile(f"{_YEAR}[-./]?{_MONTH}[-./]?{_DAY}"), 366 * 200),
)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class _PeriodicRun(NamedTuple):
    start: int
    end: int
    period: int


def brute_force_cost(character: str) -> float:
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def total_cost(segments: Sequence[Segment]) -> float:
    return sum(SEGMENT_COST + segment.cost for segment in segments)


def _variation_cost(original: str, normalized: str) -> float:
    """Return the cost of guessing which characters were capitalised, shifted or substituted."""
    if original == normalized:
        return 0.0
    n_changed = sum(a != b for a, b in zip(original, normalized, strict=True))
    return log10(
        2 if original[1:] == normalized[1:] else 1 + comb(len(normalized), n_changed)
    )


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if value[start].isdigit():
        for pattern, n_dates in _DATE_PATTERNS:
            if match := pattern.match(value, start):
                yield Segment("date", start, match.end(), log10(n_dates))


def _to_unshifted_keys(value: str) -> str:
    return value.translate(_ASCII_LOWER).translate(_UNSHIFT_TRANSLATION)


def _make_walk_segment(
    value: str, keys: str, start: int, end: int, n_turns: int
) -> Segment:
    cost = log10(len(_KEY_POSITIONS) * (end - start)) + n_turns * _TURN_COST
    cost += _variation_cost(value[start:end], keys[start:end])
    return Segment("keyboard_walk", start, end, cost)


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    keys = _to_unshifted_keys(value)
    direction = None
    n_turns = 0
    for end in range(start + 2, len(value) + 1):
        step = _KEY_DIRECTIONS.get(keys[end - 2 : end])
        if step is None:
            return
        direction, n_turns = step, n_turns + (step != direction)
        if end - start >= 3:
            yield _make_walk_segment(value, keys, start, end, n_turns)


def _walks_by_end(value: str, min_costs: Sequence[float]) -> Iterator[list[Segment]]:
    """Yield the potentially optimal keyboard walks ending at each character.

    ``min_costs`` holds the minimum cost of each prefix and must be final up to that character.
    """
    keys, starts, direction, n_turns = _to_unshifted_keys(value), [], None, 0
    for end in range(1, len(value) + 1):
        step = _KEY_DIRECTIONS.get(keys[max(end - 2, 0) : end])
        if step is None:
            starts.clear()
        elif direction is not None:
            # Ignoring turns, a shorter walk never costs more, so keep only cheaper earlier starts.
            adjusted_cost = min_costs[end - 3] - n_turns * _TURN_COST
            while starts and starts[-1][0] >= adjusted_cost:
                starts.pop()
            starts.append((adjusted_cost, end - 3, n_turns - 1))
        direction, n_turns = step, n_turns + (step != direction)
        yield [
            _make_walk_segment(value, keys, start, end, n_turns - prior_turns)
            for _, start, prior_turns in starts
        ]


def _make_repeat_segment(
    start: int, end: int, period: int, unit_cost: float
) -> Segment:
    return Segment(
        "repeat", start, end, unit_cost - SEGMENT_COST + log10((end - start) // period)
    )


def _common_prefix_length(value: str, left: int, right: int) -> int:
    """Return the common prefix length of ``value[left:]`` and ``value[right:]`` (left < right)."""
    length, step = 0, 1
    while step:
        chunk = value[left + length : left + length + step]
        if value.startswith(chunk, right + length):
            length, step = length + step, step * 2
        else:
            step //= 2
    return length


def _find_periodic_runs(value: str) -> list[_PeriodicRun]:
    """Find all maximal runs of two or more copies of a unit, each with its shortest period."""
    runs, long_runs, size, reversed_value = [], [], len(value), value[::-1]
    for period in range(1, size // 2 + 1):
        long_runs = [run for run in long_runs if run.end - run.start >= 2 * period]
        # A run's first unit includes an index divisible by the period, so only probe those indices.
        known_ends = {
            r.start + -r.start % period: r.end
            for r in long_runs
            if period % r.period == 0
        }
        end = 0
        for pos in range(0, size - period, period):
            if value[pos] != value[pos + period] or pos + period < (
                end := known_ends.get(pos, end)
            ):
                continue
            start = pos - _common_prefix_length(
                reversed_value, size - pos - period, size - pos
            )
            end = pos + period + _common_prefix_length(value, pos, pos + period)
            if end - start >= 2 * period:
                runs.append(_PeriodicRun(start, end, period))
                long_runs.append(runs[-1])
    return runs


class GuessModel:
    """Attacker model based on a word list ordered from most to least likely."""

    def __init__(self, words: Sequence[str] = COMMON_PASSWORDS):
        unique_words = dict.fromkeys(word.translate(_ASCII_LOWER) for word in words)
        self._ranks = {word: rank for rank, word in enumerate(unique_words, 1)}
        self._stems = {
            word[:end] for word in unique_words for end in range(1, len(word) + 1)
        }
        self._longest_word = max(map(len, unique_words), default=0)
        self._unit_cost = lru_cache(4096)(lambda unit: total_cost(self.segment(unit)))

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        original = value[start : start + self._longest_word]
        lowercased = original.translate(_ASCII_LOWER)
        for variant in dict.fromkeys(
            (lowercased, lowercased.translate(_LEET_TRANSLATION))
        ):
            for length in range(1, len(variant) + 1):
                word = variant[:length]
                if word not in self._stems:
                    break
                if word in self._ranks:
                    cost = log10(self._ranks[word]) + _variation_cost(
                        original[:length], word
                    )
                    yield Segment("word", start, start + length, cost)

    def _repeats(self, value: str, start: int) -> Iterator[Segment]:
        for run_start, run_end, period in _find_periodic_runs(value):
            if run_start <= start <= run_end - 2 * period:
                unit_cost = self._unit_cost(value[start : start + period])
                for end in range(start + 2 * period, run_end + 1, period):
                    yield _make_repeat_segment(start, end, period, unit_cost)

    def _repeats_by_end(
        self, value: str, min_costs: Sequence[float]
    ) -> Iterator[list[Segment]]:
        """Like ``_walks_by_end``, but yield the minimum-cost repeat for each periodic run."""
        pending = sorted(
            _find_periodic_runs(value),
            key=lambda run: run.start + 2 * run.period,
            reverse=True,
        )
        active = []
        for end in range(1, len(value) + 1):
            while pending and pending[-1].start + 2 * pending[-1].period == end:
                active.append((pending.pop(), {}))
            active, segments = [
                (run, phases) for run, phases in active if run.end >= end
            ], []
            for (_, _, period), phases in active:
                latest_start = end - 2 * period
                phase = end % period
                if phase not in phases:
                    phases[phase] = (
                        self._unit_cost(value[latest_start : latest_start + period]),
                        [],
                    )
                unit_cost, starts = phases[phase]
                while starts and min_costs[starts[-1]] >= min_costs[latest_start]:
                    starts.pop()
                # An extra unit adds less cost to a longer repeat, so dominated starts can be pruned.
                viable_starts, best_cost = [], inf
                for start in (*starts, latest_start):
                    if (cost := min_costs[start] + log10(end - start)) < best_cost:
                        viable_starts.append(start)
                        best_cost = cost
                starts[:] = viable_starts
                segments.append(
                    _make_repeat_segment(viable_starts[-1], end, period, unit_cost)
                )
            yield segments

    def patterns(self, value: str, start: int) -> Iterator[Segment]:
        """Yield every word, date, repeat and keyboard walk that begins at ``start``."""
        for matcher in (
            self._words,
            _match_dates,
            self._repeats,
            _match_keyboard_walks,
        ):
            yield from matcher(value, start)

    def segment(self, value: str) -> list[Segment]:
        """Return the segmentation with the lowest ``total_cost``; ties go to the first found."""
        # Track the minimum cost and its last segment per end position (32 bytes per character).
        size = len(value) + 1
        min_costs = array("d", [0.0]) + array("d", [inf]) * len(value)
        kinds = [""] * size
        starts = array("q", [0]) * size
        costs = array("d", [0.0]) * size
        repeats = self._repeats_by_end(value, min_costs)
        walks = _walks_by_end(value, min_costs)
        span_start, span_cost = 0, 0.0
        for pos, character in enumerate(value):
            # Only the cheapest brute-force span ending here is worth extending.
            if min_costs[pos] < min_costs[span_start] + span_cost:
                span_start, span_cost = pos, 0.0
            span_cost += brute_force_cost(character)
            brute_force = Segment("brute_force", span_start, pos + 1, span_cost)
            ending_here = (*next(repeats), *next(walks), brute_force)
            starting_here = (*self._words(value, pos), *_match_dates(value, pos))
            for kind, start, end, pattern_cost in ending_here + starting_here:
                cost = min_costs[start] + SEGMENT_COST + pattern_cost
                if cost < min_costs[end]:
                    min_costs[end], kinds[end], starts[end], costs[end] = (
                        cost,
                        kind,
                        start,
                        pattern_cost,
                    )
        segments, end = [], len(value)
        while end:
            segments.append(Segment(kinds[end], starts[end], end, costs[end]))
            end = starts[end]
        return segments[::-1]
