import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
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
from tests.support import force_multi_partition_shuffles
from velotally.llm import queries, word_tokenizer
from velotally.llm.huffman import CanonicalCode, code_lengths
from velotally.llm.token_store import read_token_store, write_token_store

TOKENIZER_FILE = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
TEXT_FRAGMENTS = [
    *" \n\t.,'sSaÉÿß×÷!-Σ1<=\u0301\u0338\u00a0",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
SKEWED_COUNTS = st.integers(1, 12).map(lambda n: 3**n // 2)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    return word_tokenizer.WordTokenizer(TOKENIZER_FILE)


@HYPOTHESIS_SETTINGS
@given(st.lists(SKEWED_COUNTS, min_size=1, max_size=8), st.integers(3, 5))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    counts = np.array(sorted(counts, reverse=True))
    candidates = map(
        np.array, combinations_with_replacement(range(1, max_bits + 1), len(counts))
    )
    min_cost = min(
        counts @ lengths for lengths in candidates if (0.5**lengths).sum() <= 1
    )
    lengths = code_lengths(np.append(counts, 0), max_bits)
    assert (
        counts @ lengths[:-1] == min_cost
        and (0.5 ** lengths[:-1].astype(int)).sum() <= 1
    )
    assert lengths.max() <= max_bits and lengths[-1] == 0


def test_codes_are_canonical():
    code = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8), interval=2)
    payload, checkpoints = code.encode(np.array([1, 4, 0, 3, 1]))
    assert payload == bytes([0b0_10_110_11, 0b1_0_000000])
    assert checkpoints.tolist() == [0, 3, 9, 10]
    with pytest.raises(ValueError, match="checkpoints"):
        code.decode(bytes(2), checkpoints, 5)
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, int), 2)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 39), min_size=1, max_size=200), st.integers(1, 20))
def test_huffman_encode_decode_round_trip(symbols, interval):
    code = CanonicalCode(code_lengths(2 ** np.arange(40), 18), interval)
    assert (
        code.decode(*code.encode(np.array(symbols)), len(symbols)).tolist() == symbols
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, by_word, texts):
    assert [ids.tolist() for ids in by_word.encode(pa.array(texts))] == list(
        map(library, texts)
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_tokenizer_matches_reference_with_small_cache_and_batch_size(name, monkeypatch):
    monkeypatch.setattr(word_tokenizer, "_REMEMBERED_WORDS", 3)
    monkeypatch.setattr(word_tokenizer, "_WORDS_PER_CALL", 2)
    path = queries.get_tokenizer_path(name)
    tokenizer = word_tokenizer.WordTokenizer(path)
    reference = Tokenizer.from_file(path)
    for text in EDGE_CASE_TEXTS[1:]:
        assert (
            tokenizer.encode(pa.array([text]))[0].tolist() == reference.encode(text).ids
        )


def test_store_preserves_order_across_shards_and_blocks(spark, tmp_path, library):
    texts = EDGE_CASE_TEXTS + sample_texts()[:60]
    doc_ids = [None, 5, 5, *range(len(texts) - 3, 0, -1)]
    with force_multi_partition_shuffles(spark):
        docs = make_documents(spark, texts, doc_ids)
        write_token_store(
            docs,
            str(tmp_path),
            TOKENIZER_FILE,
            1,
            block_tokens=2000,
            checkpoint_interval=16,
        )
    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected_order = [*sorted(doc_ids[1:]), None]
    assert [row.doc_id for row in rows] == expected_order
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert {(row.doc_id, *row.ids) for row in rows} == {
        (doc_id, *library(text), 1) for doc_id, text in zip(doc_ids, texts, strict=True)
    }

    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    blocks = pa.concat_tables(map(pq.read_table, files)).to_pylist()
    assert len(blocks) > len(files) > 1
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == expected_order
    assert sum(len(block["payload"]) for block in blocks) < 1.4 * sum(
        row.n_tokens for row in rows
    )


def test_single_symbol_corpus_round_trip(spark, tmp_path):
    write_token_store(
        make_documents(spark, [None, ""]), str(tmp_path), TOKENIZER_FILE, end_id=70_000
    )
    rows = collect_sorted_by_id(read_token_store(spark, str(tmp_path)))
    assert rows == [(0, 0, 1, [70_000]), (1, 1, 1, [70_000])]


def test_report_matches_reference_on_sample_data(spark, small_dir, library):
    token_arrays = [np.array([*library(text), 1], "<u4") for text in sample_texts()]
    offsets = accumulate(map(len, token_arrays), initial=0)
    assert collect_sorted_by_id(queries.stored_token_checksums(spark, small_dir)) == [
        (doc_id, next(offsets), len(ids), zlib.crc32(ids))
        for doc_id, ids in enumerate(token_arrays)
    ]
