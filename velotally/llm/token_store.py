"""Store a corpus as a single Huffman-coded stream of token ids, sorted by ascending ``doc_id``.

A store is a directory on any Hadoop file system:

``blocks/``
    Parquet files in stream order, with one row per block. Each block contains whole documents and
    can be decoded independently. The columns are ``shard``, ``offset`` (in tokens, within the
    shard), ``doc_ids``, ``lengths``, ``checkpoints`` (bit offsets) and the encoded ``payload``.
``manifest.json``
    The code length of every token id, the checkpoint interval and the stream offset of each shard.
    It is written last, so a store without a manifest is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally import storage
from velotally.llm.batches import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    map_texts,
)
from velotally.llm.huffman import CanonicalCode, code_lengths
from velotally.llm.ragged import Ragged
from velotally.llm.steps import stored_steps
from velotally.llm.word_tokenizer import WordTokenizer

_TOKENIZE_CHUNK_BYTES = 4 << 20


def _tokenize_documents(
    docs: DataFrame, tokenizer: WordTokenizer, end_id: int, dtype: str
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        terminated_ids = np.insert(ids.values.astype(dtype), ids.offsets[1:], end_id)
        return [Ragged.of_lengths(terminated_ids, ids.lengths + 1).to_binary()]

    return map_texts(
        docs, tokenize_batch, "ids binary", ["doc_id"], _TOKENIZE_CHUNK_BYTES
    )


def _count_token_ids(
    tokenized_df: DataFrame, vocab_size: int, dtype: str
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Collects one row per id."""

    def count_partition(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in split_batches_by_bytes(batches, "ids"):
            counts += np.bincount(
                Ragged.of_bytes(chunk["ids"], dtype).values, minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_batches(
        tokenized_df.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_blocks(
    tokenized_df: DataFrame, codec: CanonicalCode, dtype: str, block_tokens: int
) -> DataFrame:
    def encode_partition(batches: Batches) -> Iterator[list]:
        offset = 0
        for chunk in split_batches_by_bytes(
            batches, "ids", block_tokens * np.dtype(dtype).itemsize
        ):
            ids = Ragged.of_bytes(chunk["ids"], dtype)
            payload, checkpoints = codec.encode(ids.values)
            shard, doc_ids = chunk["shard"][0].as_py(), chunk["doc_id"].to_pylist()
            yield [
                [value]
                for value in (shard, offset, doc_ids, ids.lengths, checkpoints, payload)
            ]
            offset += len(ids.values)

    # Including the row id avoids skew by letting a large group of duplicates span multiple shards.
    sort_keys = F.col("doc_id").asc_nulls_last(), "digest", "row"
    sorted_df = tokenized_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_df.select(F.spark_partition_id().alias("shard"), "doc_id", "ids"),
        encode_partition,
        f"shard int, offset long, doc_ids array<{dict(tokenized_df.dtypes)['doc_id']}>, "
        "lengths array<long>, checkpoints array<long>, payload binary",
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 1 << 19,
    checkpoint_interval: int = 256,
) -> None:
    """Tokenize every document once, append ``end_id``, and write a new store at ``path``.

    Null or empty text is encoded as just ``end_id``. Null document ids sort last, and ties are
    broken by a hash of the tokens. Empty input produces a store with no documents. Duplicate rows
    are preserved, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    tokenizer = WordTokenizer(tokenizer_file)
    vocab_size = max(tokenizer.n_ids, end_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    tie_breakers = {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    with stored_steps(spark, "tokenized") as store_step:
        tokenized_df = store_step(
            _tokenize_documents(docs, tokenizer, end_id, dtype).withColumns(
                tie_breakers
            )
        )
        bit_lengths = code_lengths(
            _count_token_ids(tokenized_df, vocab_size, dtype), max_bits
        )
        codec = CanonicalCode(bit_lengths, checkpoint_interval)
        _encode_blocks(tokenized_df, codec, dtype, block_tokens).write.parquet(
            f"{path}/blocks"
        )

    block_end = F.aggregate(
        "lengths", F.col("offset"), lambda acc, length: acc + length
    )
    shard_sizes = sorted(
        spark.read.parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.max(block_end))
        .collect()
    )
    shard_starts = list(accumulate((size for _, size in shard_sizes), initial=0))
    manifest = {
        "n_tokens": shard_starts.pop(),
        "end_id": end_id,
        "checkpoint_interval": checkpoint_interval,
        "shard_starts": {
            row.shard: start
            for row, start in zip(shard_sizes, shard_starts, strict=True)
        },
        "code_lengths": bit_lengths.tolist(),
    }
    storage.write_json_if_absent(spark, f"{path}/manifest.json", manifest)


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a token store as one row per document, without a shuffle.

    The columns are ``doc_id``, ``start`` (the stream offset), ``n_tokens`` and ``ids``. If
    ``packed`` is true, ``ids`` is little-endian 32-bit binary instead of an array.
    """
    manifest = storage.read_json(spark, f"{path}/manifest.json")
    bit_lengths = np.array(manifest["code_lengths"], np.uint8)
    shard_starts = manifest["shard_starts"]
    codec = CanonicalCode(bit_lengths, manifest["checkpoint_interval"])

    def decode_partition(batches: Batches) -> Iterator[tuple]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            doc_lengths = block["lengths"].values.to_numpy()
            checkpoints = block["checkpoints"].values.to_numpy()
            symbols = codec.decode(
                block["payload"].as_py(), checkpoints, doc_lengths.sum()
            )
            ids = Ragged.of_lengths(symbols.astype("<i4", copy=False), doc_lengths)
            block_start = shard_starts[str(block["shard"])] + block["offset"].as_py()
            ids_array = ids.to_binary() if packed else ids.to_lists()
            yield block["doc_ids"].values, block_start + ids.offsets[
                :-1
            ], doc_lengths, ids_array

    blocks_df = spark.read.parquet(f"{path}/blocks")
    doc_id_type = blocks_df.schema["doc_ids"].dataType.elementType.simpleString()
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        blocks_df,
        decode_partition,
        f"doc_id {doc_id_type}, start long, n_tokens long, ids {ids_type}",
    )
