import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_by_id, make_documents
from tests.support import force_multi_partition_shuffles
from velotally.frames import create_small_df
from velotally.llm import queries
from velotally.llm.language_id import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)

LETTERS = "abcdefghijklmnopqrstuvwxyzéßж漢"


def make_synthetic_text(language_seed: int, rng: random.Random, n_words: int) -> str:
    """Generate text in a synthetic language of twelve syllables derived from ``language_seed``."""
    language_rng = random.Random(language_seed)
    syllables = ["".join(language_rng.choices(LETTERS, k=2)) for _ in range(12)]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(8)
    rows = [
        (make_synthetic_text(n, rng, 200), f"l{n}")
        for n in range(11)
        for _ in range(30 if n == 3 else 9)
    ]
    rows += [
        (make_synthetic_text(0, rng, 100), "l1"),
        (make_synthetic_text(2, rng, 900), None),
        (None, "x"),
        ("1", "y"),
    ]
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def filters(examples):
    return train_language_filters(examples)


def test_supports_more_than_eight_languages(spark, filters):
    rng = random.Random(9)
    texts = [make_synthetic_text(n % 11, rng, 8).title() for n in range(110)]
    rows = collect_sorted_by_id(
        identify_languages(make_documents(spark, texts), filters)
    )
    assert [row.lang_pred for row in rows] == [f"l{n % 11}" for n in range(110)]
    assert len(filters.languages) == 11 and all(0.3 < row.score <= 1 for row in rows)


def test_fallback_predictions_for_texts_without_known_features(spark, filters):
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents(spark, [None, "", " 12 !? ½ 😀", "ก"]), filters
        )
    )
    assert [tuple(row[1:]) for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3].lang_pred in filters.languages
    empty_filters = LanguageFilters(filters.languages, np.zeros_like(filters.planes))
    assert empty_filters.predict(pa.array(["tie"]))[0].tolist() == ["l3"]


def test_word_seen_once_in_large_training_set_identifies_language(spark):
    # Two synthetic languages; a tie would resolve to the first.
    rows = [("abc " * 200_000, "larger"), ("def " * 150_000 + "uvwxyz", "smaller")]
    filters = train_language_filters(
        create_small_df(spark, rows, "text string, lang string")
    )
    (language,), (score,) = filters.predict(pa.array(["uvwxyz"]))
    assert language == "smaller" and score > 0.9


def test_saturated_filter_false_positives_do_not_change_prediction(filters):
    rng = random.Random(10)
    texts = pa.array(
        [
            make_synthetic_text(5, rng, 100) + make_synthetic_text(99, rng, 100)
            for _ in range(20)
        ]
    )
    noise = np.random.default_rng(10).random(filters.planes.shape) < 0.9
    saturated = LanguageFilters(
        filters.languages, filters.planes | noise * np.uint8([[1], [0]])
    )
    assert saturated.false_positive_rates[0] > 0.7
    assert set(saturated.predict(texts)[0]) == {"l5"}


def test_filters_are_partition_invariant_and_respect_max_bytes(
    spark, examples, filters
):
    with force_multi_partition_shuffles(spark):
        retrained = train_language_filters(examples.repartition(5))
    assert (
        retrained.languages == filters.languages
        and (retrained.planes == filters.planes).all()
    )
    assert train_language_filters(examples, max_bytes=5000).planes.nbytes <= 5000


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = queries.predicted_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == docs.count()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
