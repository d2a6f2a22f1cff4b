"""Exact substring deduplication: remove every repeated passage in a corpus using suffix sorting.

1. Parse all texts into phrases (``prefix_free``). A phrase whose trigger occurs only once cannot
   start a repeat, which rules out most of a corpus without shuffling its text.
2. Extract contexts for the remaining phrases. Identical contexts are counted instead of sorted, so
   the cost of a passage does not depend on how often it is repeated.
3. Sort each trigger's distinct contexts in suffix order, where a window is unique if it differs
   from both neighbours. A skewed trigger with too many contexts for one task is first split by
   its surrounding bytes.
4. Remove all non-unique windows from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.llm.batches import (
    Batches,
    passthrough_columns,
    split_batches_by_bytes,
    map_batches,
    map_texts,
    unique_column_name,
    rebatch_by_key,
)
from velotally.llm.prefix_free import PrefixFreeParser, find_unique_windows
from velotally.llm.ragged import Ragged, concat_ranges, run_starts
from velotally.llm.steps import (
    Store,
    hint_shuffle_hash,
    skew_safe_join,
    row_key,
    stored_steps,
)
from velotally.storage import materialize

_CONTEXT_BATCH_SIZE = 8192
_PARTS_PER_SPLIT = 16


def _schema_with_row_key(df: DataFrame, schema: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(schema)])


def _parse_phrases(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    def parse_batch(batch: pa.Array) -> list[pa.Array]:
        text_bytes = Ragged.of_bytes(batch)
        row_indices, starts, triggers = parser.phrases(text_bytes)
        view = text_bytes.values.data
        width = parser.trigger_bytes
        positions = (text_bytes.offsets[row_indices] + triggers).tolist()
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(view[pos : pos + width]) for pos in positions],
            "u8",
        )
        fields = [starts, triggers, hashes.view(np.int64)]
        phrases = pa.StructArray.from_arrays(fields, ["first", "last", "trigger"])
        return [
            Ragged(
                phrases, np.searchsorted(row_indices, np.arange(len(batch) + 1))
            ).to_lists()
        ]

    schema = "phrases array<struct<first: int, last: int, trigger: long>>"
    return map_texts(texts, parse_batch, schema, ["row"], 1 << 18)


def _find_candidate_ranges(parsed: DataFrame) -> DataFrame:
    """Collect each row's ``first`` and ``last`` window starts for phrases with repeated triggers."""
    phrases = parsed.select("row", F.inline("phrases"))
    repeated_triggers = phrases.groupBy("trigger").count().where("count > 1")
    return (
        skew_safe_join(
            phrases, hint_shuffle_hash(repeated_triggers), "trigger", "left_semi"
        )
        .groupBy("row")
        .agg(F.collect_set(F.struct("first", "last")).alias("suspects"))
    )


def _extract_contexts(
    texts: DataFrame, candidates: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    width = parser.trigger_bytes
    context_len = parser.length - parser.trigger_bytes

    def extract(batches: Batches) -> Iterator[tuple]:
        for chunk in split_batches_by_bytes(batches, "text"):
            text_bytes = chunk["text"].cast(pa.binary()).to_pylist()
            row_indices = chunk["suspects"].value_parent_indices()
            phrases = np.column_stack(
                [row_indices, *chunk["suspects"].flatten().flatten()]
            )
            for start in range(0, len(phrases), _CONTEXT_BATCH_SIZE):
                phrase_batch = phrases[start : start + _CONTEXT_BATCH_SIZE]
                contexts = []
                for row_index, phrase_start, pos in phrase_batch.tolist():
                    text, end = text_bytes[row_index], pos + width
                    trigger_hash = xxhash.xxh3_128_digest(text[pos:end])
                    contexts.append(
                        (
                            pos,
                            trigger_hash,
                            context_len,
                            text[phrase_start:pos],
                            text[end : end + context_len],
                            1,
                        )
                    )
                yield chunk["row"].take(phrase_batch[:, 0]), *zip(
                    *contexts, strict=True
                )

    schema = "at int, core binary, reach int, head binary, tail binary, copies long"
    return map_batches(
        skew_safe_join(texts, hint_shuffle_hash(candidates), "row"),
        extract,
        _schema_with_row_key(texts, schema),
    )


def _count_distinct_contexts(contexts: DataFrame) -> DataFrame:
    """Deduplicate and count contexts. ``row`` and ``at`` are meaningful only if ``copies`` is 1."""
    min_row_key = F.struct(
        *(F.min(f"row.{name}").alias(name) for name in ("doc_id", "digest"))
    )
    return contexts.groupBy("core", "reach", "head", "tail").agg(
        F.sum("copies").alias("copies"),
        min_row_key.alias("row"),
        F.min("at").alias("at"),
    )


def _split_contexts(contexts: DataFrame) -> DataFrame:
    """Split each context's windows into parts, deriving each ``core`` key from the shared bytes."""
    context_len = F.col("reach")
    n_before = F.col("before")
    head_len = F.length("head")
    part_size = F.ceil((context_len + 1) / _PARTS_PER_SPLIT).cast("int")
    new_context_len = F.least(part_size - 1, context_len - n_before)
    n_after = context_len - n_before - new_context_len
    new_head_len = F.least(new_context_len, head_len - n_before)
    group_key = F.concat(
        "core",
        F.concat(n_before.cast("string"), F.lit(":")).cast("binary"),
        F.substring("head", head_len - n_before + 1, n_before),
        F.substring("tail", 1, n_after),
    )
    return (
        contexts.withColumn(
            "before", F.explode(F.sequence(F.lit(0), head_len, part_size))
        )
        .where(n_before + new_head_len + F.length("tail") >= context_len)
        .select(
            "row",
            (F.col("at") - n_before).alias("at"),
            F.unhex(F.md5(group_key)).alias("core"),
            new_context_len.alias("reach"),
            F.substring(
                "head", head_len - n_before - new_head_len + 1, new_head_len
            ).alias("head"),
            F.substring("tail", n_after + 1, new_context_len).alias("tail"),
            "copies",
        )
    )


def _find_unique_runs(contexts: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` start offset of each run of unique windows."""

    def find_runs(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_key(batches, "core", _CONTEXT_BATCH_SIZE):
            group_ids = batch["core"].dictionary_encode().indices.to_numpy()
            batch = batch.filter(
                np.isin(group_ids, group_ids[batch["copies"].to_numpy() == 1])
            )
            if len(batch):
                is_unique = (
                    find_unique_windows(batch)
                    & (batch["copies"].to_numpy() == 1)[:, None]
                )
                row_indices, edges = np.nonzero(
                    np.diff(is_unique, prepend=False, append=False)
                )
                positions = batch["at"].to_numpy()[row_indices[::2]]
                yield batch["row"].take(row_indices[::2]), positions - edges[
                    1::2
                ] + 1, positions - edges[::2]

    sorted_contexts = contexts.repartition("core").sortWithinPartitions("core", "tail")
    return map_batches(
        sorted_contexts,
        find_runs,
        _schema_with_row_key(contexts, "first int, last int"),
    )


def _unique_runs_by_row(
    contexts: DataFrame, max_group: int, checkpoint: Store
) -> DataFrame:
    """Collect each row's runs of candidate windows that are confirmed to be unique."""
    runs = []
    while True:
        contexts = checkpoint(_count_distinct_contexts(contexts))
        hot_keys = checkpoint(
            contexts.groupBy("core").count().where(F.col("count") > max_group)
        )
        runs.append(
            checkpoint(
                _find_unique_runs(
                    skew_safe_join(contexts, hot_keys, "core", "left_anti")
                )
            )
        )
        if hot_keys.isEmpty():
            runs_by_row = reduce(DataFrame.union, runs).groupBy("row")
            return runs_by_row.agg(
                F.collect_list(F.struct("first", "last")).alias("cleared")
            )
        contexts = _split_contexts(
            skew_safe_join(contexts, hot_keys, "core", "left_semi")
        )


def _repeat_boundaries(ranges: DataFrame) -> DataFrame:
    """Return each row's offsets where window starts switch between unique and repeated."""

    def subtract_unique_runs(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            edges = []
            for runs in (batch["suspects"], batch["cleared"]):
                row_offsets = runs.value_parent_indices().to_numpy() << 32
                first, last = (field.to_numpy() for field in runs.flatten().flatten())
                edges += [row_offsets + first, row_offsets + last + 1]
            # Unique runs lie within candidate ranges, so every edge toggles the repeated state.
            positions, n_edges = np.unique_counts(np.concatenate(edges))
            boundaries = positions[n_edges % 2 == 1]
            offsets = np.searchsorted(boundaries >> 32, np.arange(len(batch) + 1))
            yield batch["row"], Ragged(boundaries & 0xFFFFFFFF, offsets).to_lists()

    return map_batches(
        ranges, subtract_unique_runs, _schema_with_row_key(ranges, "flips array<int>")
    )


def _remove_repeated_spans(
    texts: Ragged, boundaries: Ragged, length: int
) -> tuple[pa.Array, pa.Array]:
    """Return the spans covered by repeated windows and the bytes left after removing them."""
    row_indices = boundaries.owners()[::2]
    row_offsets, text_lengths = texts.offsets[row_indices], texts.lengths[row_indices]
    starts, ends = boundaries.values[::2], np.minimum(
        boundaries.values[1::2] + length - 1, text_lengths
    )
    in_bounds = starts + length <= text_lengths
    row_indices, row_offsets, starts, ends = (
        row_indices[in_bounds],
        row_offsets[in_bounds],
        starts[in_bounds],
        ends[in_bounds],
    )
    is_span_start = run_starts(row_indices) | (starts > np.roll(ends, 1))
    row_indices, row_offsets, starts, ends = (
        *(values[is_span_start] for values in (row_indices, row_offsets, starts)),
        ends[np.roll(is_span_start, -1)],
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))

    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(row_offsets + starts, ends - starts)] = False
    deduped_lengths = texts.lengths - Ragged(ends - starts, offsets).sums()
    deduped_texts = Ragged.of_lengths(texts.values[keep_mask], deduped_lengths)
    return Ragged(spans, offsets).to_lists(), deduped_texts.to_binary()


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 400,
    max_group: int = 1000,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A UTF-8 byte is removed if it is part of a ``length``-byte substring that also occurs at another
    position in any row. All occurrences are removed, including overlapping ones and those in
    duplicate rows. Spans are maximal, end-exclusive and may split a multi-byte character. Null
    text is treated as empty.

    ``max_group`` caps the contexts a task sorts for one trigger; it does not affect the result.

    Returns one row per input row, including duplicates and rows with null IDs; empty input gives
    empty output. An output column replaces a ``keep`` column of the same name.
    """
    if max_group < 1:
        raise ValueError("max_group must be positive")
    parser = PrefixFreeParser(length)
    text = F.col("text").cast("string")
    texts = docs.select(row_key().alias("row"), text.alias("text"))
    with stored_steps(docs.sparkSession, "passages") as checkpoint:
        candidates = checkpoint(
            _find_candidate_ranges(checkpoint(_parse_phrases(texts, parser)))
        )
        unique_runs = _unique_runs_by_row(
            _extract_contexts(texts, candidates, parser), max_group, checkpoint
        )
        repeats = materialize(
            _repeat_boundaries(candidates.join(unique_runs, "row", "left"))
        )

    def remove_spans(batches: Batches) -> Iterator[tuple]:
        for chunk in split_batches_by_bytes(batches, 0):
            content, boundaries, *passthrough = chunk.columns
            content = Ragged.of_bytes(content)
            yield *passthrough, content.lengths, *_remove_repeated_spans(
                content, Ragged.of_lists(boundaries), length
            )

    result_schema = StructType.fromDDL(
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    join_key, content_col, boundaries_col = (
        unique_column_name(docs, name) for name in ("row", "content", "flips")
    )
    joined = skew_safe_join(
        docs.withColumn(join_key, row_key()),
        hint_shuffle_hash(repeats.toDF(join_key, boundaries_col)),
        join_key,
        "left",
    )
    joined = joined.select(
        text.alias(content_col),
        boundaries_col,
        *passthrough_columns(keep, result_schema.names),
    )
    return map_batches(
        joined,
        remove_spans,
        StructType(joined.schema.fields[2:] + result_schema.fields),
    )
