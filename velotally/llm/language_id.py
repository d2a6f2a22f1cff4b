"""Language identification with one Bloom filter of n-grams per language, stored bit-sliced.

All filters share their hash functions, and slot ``i`` holds bit ``i`` of every language, so a few
reads and a bitwise AND find all filters that contain an n-gram. Hits are counted per language over
the whole text, and each count is corrected for that filter's false positive rate.

N-grams are sequences of two to five UTF-8 bytes of normalized text: lowercase letters, with a
single space between and around the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.frames import collect_at_most
from velotally.llm.batches import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    map_texts,
)
from velotally.llm.ragged import Ragged
from velotally.llm.steps import stored_steps
from velotally.llm.words import (
    LOW_BYTE_MASKS,
    classify_utf8_bytes,
    uint64_windows,
    mix64,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_NGRAM_ORDERS = (2, 3, 4, 5)
_HASH_FACTORS = mix64(np.arange(1, 4, dtype=np.uint64)) | 1
_SLOTS_PER_GRAM = 8
_MAX_BUFFERED_COUNTS = 500_000


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Reduce each text to lowercase words between single spaces, or one space if it has none."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    padded = Ragged.of_bytes(pc.binary_join_element_wise("", lowered, "", " "))
    is_letter = classify_utf8_bytes(padded.values, str.isalpha).view(bool)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[padded.offsets[:-1]] = True
    return Ragged(np.where(is_letter, padded.values, ord(" ")), padded.offsets).where(
        keep_mask
    )


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    return (
        ((ngrams * factor) >> (64 - slot_bits)).view(np.int64)
        for factor in _HASH_FACTORS
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``n`` uses bit ``n % 8`` of each ``planes[n // 8]`` byte."""

    languages: tuple[str, ...]
    planes: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        bits = (self.planes[n // 8] & (1 << n % 8) for n in range(len(self.languages)))
        fill_ratios = (
            np.fromiter(map(np.count_nonzero, bits), float) / self.planes.shape[1]
        )
        return fill_ratios ** len(_HASH_FACTORS)

    def _evidence(self, normalized: Ragged) -> np.ndarray:
        """Estimate the n-gram matches per language and text, corrected for false positives."""
        hits = np.zeros((len(self.languages), len(normalized)))
        windows = uint64_windows(normalized.values).copy()
        remaining = normalized.remaining()
        for order in _NGRAM_ORDERS:
            slots = list(
                _hash_to_slots(
                    windows & LOW_BYTE_MASKS[order],
                    self.planes.shape[1].bit_length() - 1,
                )
            )
            in_bounds = (remaining >= order) * np.uint8(255)
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([in_bounds, *map(plane.take, slots)])
                for bit, counts in enumerate(
                    hits[8 * plane_index : 8 * plane_index + 8]
                ):
                    counts += np.add.reduceat(
                        masks >> bit & 1, normalized.offsets[:-1], dtype="u4"
                    )
        total_ngrams = sum(
            np.maximum(normalized.lengths - order + 1, 0) for order in _NGRAM_ORDERS
        )
        rates = self.false_positive_rates[:, None]
        return np.maximum(hits - rates * total_ngrams, 0) / np.maximum(1 - rates, 1e-9)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        normalized = _normalize_texts(texts)
        evidence = self._evidence(normalized)
        predictions = np.array(self.languages, object)[evidence.argmax(axis=0)]
        scores = evidence.max(axis=0) / np.maximum(evidence.sum(axis=0), 1e-9)
        return np.where(normalized.lengths > 1, predictions, UNDETERMINED), scores


def _count_longest_ngrams(batches: Batches) -> Iterator[list[pa.Array]]:
    """Count the longest n-gram at each position. The shorter ones are its prefixes."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.Array]:
        sums = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        sums = sums.aggregate([("n", "sum")])
        return [sums[name].combine_chunks() for name in ("lang", "gram", "n_sum")]

    buffer: list[pa.Table] = []
    for chunk in split_batches_by_bytes(batches, "text", 2 << 20):
        for lang in chunk["lang"].unique():
            normalized = _normalize_texts(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            widths = np.minimum(normalized.remaining(), max(_NGRAM_ORDERS))
            ngrams, n = np.unique_counts(
                uint64_windows(normalized.values) & LOW_BYTE_MASKS[widths]
            )
            buffer.append(
                pa.table({"lang": pa.repeat(lang, len(n)), "gram": ngrams, "n": n})
            )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _build_language_profiles(
    ngram_counts: DataFrame, sizes: dict[str, int], min_ratio: float
) -> DataFrame:
    """Select the ``gram`` values characteristic of each ``language`` (its index in ``sizes``)."""
    gram = F.col("gram")
    prefixes = [
        F.when(gram >= 256 ** (order - 1), gram % 256**order) for order in _NGRAM_ORDERS
    ]
    lang_index = F.array_position(F.lit(list(sizes)), F.col("lang")).cast("int") - 1
    frequency = F.col("n") / F.lit(list(sizes.values()))[F.col("language")]
    return (
        ngram_counts.select(
            lang_index.alias("language"),
            F.explode(F.array_compact(F.array(*prefixes))).alias("gram"),
            "n",
        )
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(frequency >= min_ratio * F.col("highest"))
        .select("language", "gram")
    )


def _build_bit_planes(profiles: DataFrame, n_planes: int, slot_bits: int) -> np.ndarray:
    """Build the bit planes in Spark, packing eight slots per row, and collect them to the driver."""

    def set_bits(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            lang_index = batch["language"].to_numpy().astype(np.int64)
            for slots in _hash_to_slots(
                batch["gram"].to_numpy().view(np.uint64), slot_bits
            ):
                byte_offset = (lang_index // 8 << slot_bits) + slots
                yield byte_offset // 8, 1 << (byte_offset % 8 * 8 + lang_index % 8)

    bits = map_batches(profiles, set_bits, "word long, bits long")
    nonzero_words = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros((n_planes << slot_bits) // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(n_planes, -1)


def train_language_filters(
    labelled: DataFrame,
    min_ratio: float = 0.25,
    max_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Train the filters on all rows with a non-null ``lang`` and at least one letter in ``text``.

    A language's filter includes each of its n-grams, however rare, unless its relative frequency is
    less than ``min_ratio`` times that in another language. This excludes noise from wrong labels
    and quotations; set it to 0 to include every n-gram. The filters never exceed ``max_bytes``; a
    tight limit raises the false positive rate, which scoring corrects for.
    """
    examples = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    )
    examples = (
        examples.toDF("text", "lang").dropna().where(F.col("text").rlike(r"\p{L}"))
    )
    partial_counts = map_batches(
        examples, _count_longest_ngrams, "lang string, gram long, n long"
    )
    with stored_steps(labelled.sparkSession, "languages") as store:
        ngram_counts = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = ngram_counts.groupBy("lang").agg(F.sum("n").alias("n"))
        totals = collect_at_most(totals, MAX_LANGUAGES, "languages")
        totals = totals.sort_by(
            [("n", "descending"), ("lang", "ascending")]
        ).to_pydict()
        sizes = dict(zip(totals["lang"], totals["n"], strict=True))
        if not sizes:
            return LanguageFilters((), np.zeros((0, 8), np.uint8))
        profiles = store(_build_language_profiles(ngram_counts, sizes, min_ratio))
        max_profile_size = (
            profiles.groupBy("language").count().agg(F.max("count")).first()[0] or 1
        )
        n_planes = -(-len(sizes) // 8)
        max_slot_bits = max((max_bytes // n_planes).bit_length() - 1, 3)
        slot_bits = min(
            (_SLOTS_PER_GRAM * max_profile_size).bit_length(), max_slot_bits
        )
        return LanguageFilters(
            tuple(sizes), _build_bit_planes(profiles, n_planes, slot_bits)
        )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each text's language as ``lang_pred``, with its share of all matches as ``score``.

    Ties go to the language with more training text. Returns ``und`` with a score of 0 if the text
    is null or has no letters, or if the filters are empty. Requires no shuffle.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    an empty result. An output column replaces a ``keep`` column of the same name.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(filters)
    schema = "lang_pred string, score double"
    return map_texts(
        docs, lambda texts: broadcast.value.predict(texts), schema, keep, 1 << 18
    )
