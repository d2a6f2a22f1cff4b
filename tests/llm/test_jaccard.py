import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents,
    random_words,
    sample_texts,
)
from tests.support import force_multi_partition_shuffles, collect_sorted_tuples
from velotally.frames import create_small_df
from velotally.llm import components, jaccard, queries
from velotally.llm.shingles import Similarity
from velotally.llm.steps import stored_steps


def shingle_set(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    min_jaccard = Fraction(str(threshold))
    pairs = combinations([item for item in enumerate(sets) if item[1]], 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= min_jaccard * len(a | b)
    ]


def reference_components(texts, similarity):
    sets = [shingle_set(text, similarity.width) for text in texts]
    labels = list(range(len(sets)))
    for edge in brute_force_similar_pairs(sets, similarity.threshold):
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return [
        (n, len(s), labels[n], sets.index(s) if s else n) for n, s in enumerate(sets)
    ]


def make_near_duplicate_texts(seed):
    """Generate texts of varying lengths, each with variants from successive single-word edits."""
    rng, texts = random.Random(seed), []
    common_words = random_words(rng, 12)
    for size in (1, 2, 4, 7, 12, 20, 30, 45, 70, 200):
        variants = [common_words[: rng.randint(0, size)] + random_words(rng, size)]
        for _ in range(14):
            words = list(rng.choice(variants))
            pos = rng.choice([len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                common_words, k=rng.randint(0, 1)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, "A", "É", "é"]


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [(Similarity(4, 0.85), None), (Similarity(2, 0.8), 25), (Similarity(1, 0.5), 1000)],
)
def test_components_match_brute_force_reference(spark, similarity, boundary):
    texts = make_near_duplicate_texts(similarity.width)
    components_df = jaccard.jaccard_components(
        make_documents(spark, texts), similarity, boundary
    )
    assert collect_sorted_tuples(components_df) == reference_components(
        texts, similarity
    )


@pytest.mark.parametrize(("threshold", "boundary"), [(0.8, 0), (0.5, 20)])
def test_finds_all_pairs_across_tiles_and_size_boundary(
    spark, monkeypatch, threshold, boundary
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    texts = make_near_duplicate_texts(14)
    sets = [shingle_set(text, 2) for text in texts]
    distinct_sets = [
        shingles if sets.index(shingles) == n else None
        for n, shingles in enumerate(sets)
    ]
    with force_multi_partition_shuffles(spark):
        edges_df = jaccard.jaccard_links(
            make_documents(spark, texts), Similarity(2, threshold), boundary
        )
    assert collect_sorted_tuples(edges_df) == brute_force_similar_pairs(
        distinct_sets, threshold
    )


def test_size_boundary_increases_with_shingle_frequency(spark):
    def get_boundary(frequency):
        rows = [
            (size, list(range(size)), [frequency] * size)
            for size in (10, 20, 100, 5000)
        ]
        sets_df = create_small_df(
            spark, rows, "size long, shingles array<long>, frequencies array<long>"
        )
        return jaccard.choose_size_boundary(sets_df, Similarity())

    assert [get_boundary(frequency) for frequency in (2, 1000, 10**9)] == [0, 20, 100]


def test_connected_components_handles_chain_and_star_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 50)
    chain = random.Random(15).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    with force_multi_partition_shuffles(spark), stored_steps(
        spark, "test"
    ) as materialize:
        edges_df = materialize(
            create_small_df(spark, edges, "one long, other long").repartition(5)
        )
        roots = collect_sorted_tuples(
            components.connected_components(edges_df, materialize)
        )
    assert roots == [(n, 0) for n in range(1, 150)] + [
        (n, 200) for n in (*range(201, 300), 999)
    ]


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(16)
    text_a, text_b, text_c = (" ".join(random_words(rng, 60)) for _ in range(3))
    rows = [
        (None, text_a),
        (7, text_a + " more"),
        (9, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (1, None),
    ]
    docs = create_small_df(
        spark, [*rows, (1, None), (2, None)], "doc_id long, text string"
    )
    deduped = jaccard.drop_near_duplicates(docs).collect()
    assert len(deduped) == 5 and set(deduped) == {
        rows[1],
        rows[3],
        rows[5],
        (1, None),
        (2, None),
    }


def test_report_matches_reference_on_sample_data(spark, small_dir):
    expected = reference_components(sample_texts(), Similarity(4, 0.85))
    assert (
        collect_sorted_tuples(queries.near_duplicate_components(spark, small_dir))
        == expected
    )
