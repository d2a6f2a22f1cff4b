"""All credentials in this file are fake test values."""

import hashlib
import random
import re
import string
import tracemalloc
from functools import cache
from itertools import groupby, pairwise
from math import comb, log10

import pyarrow as pa
import pytest
from velotally.llm import queries
from velotally.llm.guess_cost import (
    SEGMENT_COST,
    GuessModel,
    brute_force_cost,
    total_cost,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    re.A | re.I,
)


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("Summer2019", [("word", "Summer"), ("date", "2019")]),
        ("dragon24.12.1987", [("word", "dragon"), ("date", "24.12.1987")]),
        ("asdfghjkadmin", [("keyboard_walk", "asdfghjk"), ("word", "admin")]),
        ("k7k7k7k7Zp3", [("repeat", "k7k7k7k7"), ("brute_force", "Zp3")]),
        ("", []),
    ],
)
def test_segments_value_by_pattern(value, expected):
    assert [
        (s.kind, value[s.start : s.end]) for s in GuessModel().segment(value)
    ] == expected


def test_segmentation_has_minimum_cost():
    model, rng = GuessModel(), random.Random(4)

    @cache
    def min_cost(value, start):
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, sum(map(brute_force_cost, value[start:end]))) for end in ends
        ]
        candidates += (
            [(s.end, s.cost) for s in model.patterns(value, start)]
            if candidates
            else []
        )
        return min(
            (SEGMENT_COST + cost + min_cost(value, end) for end, cost in candidates),
            default=0,
        )

    fragments = ["love", "Admin", "1999", "0101", "qwer", "aa", "z", "7", "!", "İ"]
    for _ in range(300):
        value = "".join(rng.choices(fragments, k=rng.randint(1, 7)))
        segments = model.segment(value)
        assert "".join(value[s.start : s.end] for s in segments) == value
        assert total_cost(segments) == pytest.approx(min_cost(value, 0))


@cache
def plain_piece_cost(segment):
    """Return a letter segment's minimum cost as brute force, a repeat or a top-row keyboard walk."""
    costs = [len(segment) * log10(26)]
    size = len(segment)
    if (period := (segment + segment).find(segment, 1)) < size:
        costs.append(
            plain_cost(segment[:period]) - SEGMENT_COST + log10(size // period)
        )
    steps = [
        curr - prev for prev, curr in pairwise(map("qwertyuiop".index, segment.lower()))
    ]
    if size >= 3 and set(steps) <= {-1, 1}:
        n_upper = sum(map(str.isupper, segment))
        case_variants = 1 + (n_upper if segment[1:].islower() else comb(size, n_upper))
        costs.append(log10(47 * size * case_variants * 6 ** len(list(groupby(steps)))))
    return min(costs)


@cache
def plain_cost(value):
    costs = (
        plain_cost(value[:i]) + plain_piece_cost(value[i:]) for i in range(len(value))
    )
    return SEGMENT_COST + min(costs) if value else 0


def test_long_value_cost_matches_exhaustive_search():
    model = GuessModel([])
    rng = random.Random(6)
    keyboard_walk = "qwertyuiopoiuytrew"
    values = ["q" * 96, "qetuowryipqrupwtoe" * 3, keyboard_walk + keyboard_walk[:-1]]
    fragments = ["q", "w", "W", "p", "qw", "qqw", "ertyuiop", "QwErTy", keyboard_walk]
    for _ in range(150):
        units = (
            "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(40)
        )
        values.append(
            "".join(unit * rng.randint(1, 6) for unit in units)[: rng.randint(33, 70)]
        )
    for value in values:
        segments = model.segment(value)
        assert "".join(value[s.start : s.end] for s in segments) == value
        assert total_cost(segments) == pytest.approx(plain_cost(value)), value


def test_long_value_is_fully_segmented_within_memory_limit():
    value = "".join(random.Random(24).choices(string.ascii_letters, k=10_000))
    model = GuessModel()
    tracemalloc.start()
    try:
        segments, (_, peak_bytes) = (
            model.segment(value),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert "".join(value[s.start : s.end] for s in segments) == value
    assert peak_bytes < 64 * len(value)
