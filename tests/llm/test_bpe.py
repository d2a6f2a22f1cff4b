import hashlib
import json
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    sample_texts,
)
from velotally.frames import create_small_df
from velotally.llm import bpe, queries
from velotally.llm.bpe_vocabulary import Vocabulary
from velotally.llm.ragged import Ragged
from velotally.llm.token_counts import count_batch, merge_by_rank

TOKENIZER_FILE = queries.get_tokenizer_path(queries.BYTE_TOKENIZER)
TEXT_FRAGMENTS = [
    *" \n\t'stdrevlm1!é\u00a0\u3000",
    "  ",
    "'ll",
    "'re",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(Vocabulary.from_file(TOKENIZER_FILE))


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_batch_encoding_matches_reference_tokenizer(library, codec, texts):
    expected = reference_token_ids(library, texts)
    ids = codec.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == expected
    assert codec.decode(ids).to_pylist() == texts
    assert count_batch(pa.array(texts), codec.vocabulary).tolist() == list(
        map(len, expected)
    )


def test_token_pair_is_compatible_iff_it_reencodes_unchanged(codec, library):
    run_tokens = [library.token_to_id(c * n) for c in "a0=.-" for n in range(1, 9)]
    run_tokens = [token for token in run_tokens if token is not None]
    pairs = np.random.default_rng(6).integers(0, 6000, (20_000, 2))
    pairs = np.concatenate(
        [pairs, [(left, right) for left in run_tokens for right in run_tokens]]
    )
    ragged_pairs = Ragged(pairs.ravel(), np.arange(0, pairs.size + 1, 2))
    merged = merge_by_rank(
        ragged_pairs.expand(codec.vocabulary.token_bytes), codec.vocabulary
    )
    expected = [
        np.array_equal(pair, tokens) for pair, tokens in zip(pairs, merged, strict=True)
    ]
    assert codec.compatible(*pairs.T).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_falls_back_to_rank_merging_only_for_incorrect_proposals(
    codec, library, monkeypatch
):
    merged_words = []

    def merge_spy(words, vocabulary):
        merged_words.extend(word.tobytes().decode() for word in words)
        return merge_by_rank(words, vocabulary)

    monkeypatch.setattr(bpe, "merge_by_rank", merge_spy)
    words = [" the", " bicycle", " counters", " thorreou", " retitioning", " ndeawhst"]
    codec.encode(pa.array(["".join(words)]))
    proposals = codec.propose(Ragged.of_bytes(pa.array(words)))
    results = zip(words, proposals, reference_token_ids(library, words), strict=True)
    assert merged_words == [
        word for word, proposal, ids in results if proposal.tolist() != ids
    ]
    assert 0 < len(merged_words) <= 3


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, "ACGT", "的一是不了人我在有他", "=-*"]
)
def test_merging_long_word_uses_bounded_rank_lookups(
    codec, library, monkeypatch, alphabet
):
    lookup_sizes = []
    original_ranks = Vocabulary.ranks

    def ranks_spy(vocabulary, left, right):
        lookup_sizes.append(len(left))
        return original_ranks(vocabulary, left, right)

    monkeypatch.setattr(Vocabulary, "ranks", ranks_spy)
    words = ["".join(random.Random(8).choices(alphabet, k=100_000))]
    merged = merge_by_rank(Ragged.of_bytes(pa.array(words)), codec.vocabulary)
    assert [merged.values.tolist()] == reference_token_ids(library, words)
    assert len(lookup_sizes) < 200


def test_dataframe_encode_decode_round_trip(spark, library):
    long_word = "".join(random.Random(7).choices("etaoinshr", k=20_000))
    texts = [*EDGE_CASE_TEXTS, long_word]
    encoded_df = bpe.encode(make_documents(spark, texts), TOKENIZER_FILE)
    assert [row.ids for row in collect_sorted_by_id(encoded_df)] == reference_token_ids(
        library, texts
    )
    assert [
        row.text for row in collect_sorted_by_id(bpe.decode(encoded_df, TOKENIZER_FILE))
    ] == [t or "" for t in texts]


def test_decode_handles_invalid_token_ids(spark, library):
    partial_char_ids = reference_token_ids(library, ["😀"])[0][:1]
    rows = [(0, None), (1, [64, None, -5, 10**6, 65]), (2, partial_char_ids)]
    decoded_df = bpe.decode(
        create_small_df(spark, rows, "doc_id long, ids array<int>"), TOKENIZER_FILE
    )
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        "",
        "ab",
        library.decode(partial_char_ids),
    ]


def test_rejects_unsupported_vocabularies(tmp_path, library):
    with pytest.raises(ValueError, match="Only byte-level"):
        Vocabulary.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    tokenizer_config = json.loads(library.to_str())
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="later than"):
        Vocabulary.from_file(tmp_path / "reversed.json")


def test_reports_match_reference_on_sample_data(spark, small_dir, library):
    texts = sample_texts()
    digests = collect_sorted_by_id(queries.bpe_round_trip(spark, small_dir))
    counts = collect_sorted_by_id(queries.document_token_counts(spark, small_dir))
    for doc_id, (text, ids) in enumerate(
        zip(texts, reference_token_ids(library, texts), strict=True)
    ):
        payloads = np.array(ids, "<u4").tobytes(), text.encode()
        hashes = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert digests[doc_id] == (doc_id, len(ids), *hashes)
        assert counts[doc_id] == (doc_id, len(text.encode()), len(ids), len(ids) > 512)
