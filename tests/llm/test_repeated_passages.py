import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_prose,
    sample_texts,
)
from tests.support import force_multi_partition_shuffles
from velotally.llm import queries
from velotally.llm.prefix_free import PrefixFreeParser
from velotally.llm.ragged import Ragged
from velotally.llm.repeated_passages import remove_repeated_passages


def reference_remove_passages(texts, length):
    contents = [(text or "").encode() for text in texts]
    windows = [
        [c[i : i + length] for i in range(len(c) - length + 1)] for c in contents
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for content, doc_windows in zip(contents, windows, strict=True):
        mask = bytearray(len(content))
        for i, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                mask[i : i + length] = b"x" * length
        retained = bytes(
            byte for byte, removed in zip(content, mask, strict=True) if not removed
        )
        yield len(content), [
            match.span() for match in re.finditer(b"x+", mask)
        ], retained


def run_passage_removal(spark, texts, **options):
    result_df = remove_repeated_passages(make_documents(spark, texts), **options)
    return [tuple(row[1:]) for row in collect_sorted_by_id(result_df)]


@pytest.mark.parametrize("length", [2, 3, 17, 400])
def test_each_window_starts_in_exactly_one_phrase_and_contains_its_trigger(length):
    rng = random.Random(17)
    parser = PrefixFreeParser(length)
    texts = [
        random_prose(rng, 300),
        "",
        "a" * 900,
        "abc" * 300,
        "b" * length,
        "c" * (length - 1),
    ]
    starts = [[] for _ in texts]
    for text_index, phrase_start, trigger in zip(
        *parser.phrases(Ragged.of_bytes(pa.array(texts)))
    ):
        assert trigger + parser.trigger_bytes <= phrase_start + length
        starts[text_index] += range(
            phrase_start, min(trigger, len(texts[text_index]) - length) + 1
        )
    assert starts == [list(range(len(text) - length + 1)) for text in texts]


@pytest.mark.parametrize(("length", "max_group"), [(13, 1000), (60, 1)])
def test_matches_brute_force_reference_on_repetitive_texts(spark, length, max_group):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abé\0", k=1 + length // 8)) for _ in range(4)]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    with force_multi_partition_shuffles(spark):
        rows = run_passage_removal(spark, texts, length=length, max_group=max_group)
    assert rows == list(reference_remove_passages(texts, length))
    assert any(len(spans) > 1 for _, spans, _ in rows)


def test_handles_min_length_boundary_and_high_frequency_passage(spark):
    rng = random.Random(18)
    short, exact_a, exact_b, common = (
        random_prose(rng, 200)[:size] for size in (399, 400, 400, 700)
    )
    texts = [
        f"[{short}]",
        f"({short})",
        f"[{exact_a}]",
        exact_a + exact_b,
        exact_b,
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        random_prose(rng, n) + common[n % 7 :] + random_prose(rng, 50 - n)
        for n in range(50)
    ]
    rows = run_passage_removal(spark, texts, max_group=5)
    assert rows == list(reference_remove_passages(texts, 400))
    spans = [row[1] for row in rows[:7]]
    assert spans == [[], [], [(1, 401)], [(0, 800)], [(0, 400)], [], [(0, 401)]]


def test_rows_with_null_ids_are_treated_as_separate_documents(spark):
    text_a, text_b, text_c = (
        random_prose(random.Random(seed), 100) for seed in range(3)
    )
    docs = make_documents(
        spark, [text_a, text_a, text_b, text_c], [None, None, None, None]
    )
    retained = sorted(row.kept for row in remove_repeated_passages(docs).collect())
    assert retained == sorted([b"", b"", text_b.encode(), text_c.encode()])


def test_report_matches_reference_on_sample_data(spark, small_dir):
    rows = collect_sorted_by_id(queries.repeated_passage_removal(spark, small_dir))
    assert [tuple(row[1:]) for row in rows] == [
        (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for n_bytes, spans, retained in reference_remove_passages(sample_texts(), 400)
    ]
