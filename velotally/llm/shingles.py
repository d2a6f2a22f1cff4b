"""Word shingling and prefix filtering to find near-duplicate candidates."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import map_texts
from velotally.llm.ragged import Ragged, concat_ranges, run_starts
from velotally.llm.steps import Store, hint_shuffle_hash, skew_safe_join, row_key
from velotally.llm.words import RollingHash, hash_words


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    forms one shingle, and a text with no words matches nothing. Shingles are compared by 64-bit
    hash, and the threshold is checked with exact integer arithmetic.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap, left_size, right_size):
        """Return whether two sets meet the Jaccard threshold. Accepts arrays or columns."""
        numerator, denominator = self._ratio
        return (
            overlap * (denominator + numerator) >= (left_size + right_size) * numerator
        )

    def least_overlap(self, size):
        """Return the minimum overlap a set of ``size`` needs to match. Accepts arrays or columns."""
        numerator, denominator = self._ratio
        scaled = size * numerator + denominator - 1
        return (
            F.floor(scaled / denominator)
            if isinstance(size, Column)
            else scaled // denominator
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        content = Ragged.of_bytes(pc.ascii_lower(texts))
        is_space = (content.values == 0x20) | (content.values >= 0x09) & (
            content.values <= 0x0D
        )
        words = hash_words(content, ~is_space)
        widths = np.clip(words.lengths, 1, self.width)
        counts = words.lengths - widths + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = RollingHash(words.values).of(starts, np.repeat(widths, counts))
        shingles = Ragged.of_lengths(hashes.view(np.int64), counts)
        for doc_shingles in shingles:
            doc_shingles.sort()
        return shingles.where(run_starts(shingles.values, shingles.owners()))


def summarize_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's shingle set ``fingerprint``, ``size`` and ``prefix``.

    Each result also has the document's ``row`` key and a unique ``number``. The prefix holds the
    smallest hashes. Matching sets have their first few common shingles in both prefixes, so a set
    with a match has at most ``spare`` prefix hashes that appear in no other set's prefix.
    """

    def get_prefix_overlap(size: np.ndarray) -> np.ndarray:
        return 1 + similarity.least_overlap(size) // 16

    def summarize(texts: pa.Array) -> tuple:
        sets = similarity.sets(texts)
        sizes = sets.lengths
        min_overlaps = similarity.least_overlap(sets.lengths)
        lengths = np.minimum(sizes - min_overlaps + get_prefix_overlap(sizes), sizes)
        prefixes = Ragged.of_lengths(
            sets.values[concat_ranges(sets.offsets[:-1], lengths)], lengths
        )
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            fingerprints,
            sizes,
            prefixes.to_lists(),
            lengths - get_prefix_overlap(min_overlaps),
        )

    schema = "fingerprint binary, size long, prefix array<long>, spare long"
    summaries = map_texts(
        docs.select(row_key().alias("row"), "text"), summarize, schema, ["row"]
    )
    return summaries.withColumn("number", F.monotonically_increasing_id())


def distinct_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a ``set_id`` and its ``first`` document."""
    sort_key = F.struct(F.isnull("row.doc_id").alias("lacks_id"), "row")
    return (
        summaries.where("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("number").alias("set_id"),
            F.min(sort_key).alias("first"),
            *(F.first(name).alias(name) for name in ("prefix", "spare")),
        )
    )


def _apply_prefix_filter(sets: DataFrame) -> DataFrame:
    """Keep sets whose prefixes allow a match. Shingles are only aggregated, avoiding hot keys."""
    singleton_counts = (
        sets.select("set_id", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_sets"), F.min("set_id").alias("set_id"))
        .where("n_sets = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_lonely"))
    )
    sets_with_counts = sets.select("set_id", "first.row", "spare").join(
        singleton_counts, "set_id", "left"
    )
    return sets_with_counts.where("coalesce(n_lonely, 0) <= spare").select(
        "set_id", "row"
    )


def find_candidate_sets(
    docs: DataFrame, sets: DataFrame, similarity: Similarity, checkpoint: Store
) -> DataFrame:
    """Return the ``set_id``, ``size`` and shared ``shingles`` of each near-duplicate candidate.

    Shingles are sorted by their ``frequencies`` among the candidates, rarest first. Full shingle
    sets are built only for documents that pass the prefix filter.
    """
    candidates = hint_shuffle_hash(checkpoint(_apply_prefix_filter(sets)))
    texts = skew_safe_join(
        docs.select(row_key().alias("row"), "text"), candidates, "row"
    )
    full_sets = checkpoint(
        map_texts(
            texts.dropDuplicates(["set_id"]),
            lambda batch: [similarity.sets(batch).to_lists()],
            "shingles array<long>",
            ["set_id"],
        )
    )
    sizes = full_sets.select("set_id", F.size("shingles").cast("long").alias("size"))
    postings = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    # A set's shingles are spread across all tasks, so map-side aggregation would not help.
    return checkpoint(
        skew_safe_join(postings, hint_shuffle_hash(shared_shingles), "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("count", "shingle")).alias("shared"))
        .join(hint_shuffle_hash(sizes), "set_id")
        .where(F.size("shared") >= similarity.least_overlap(F.col("size")))
        .withColumn("ordered", F.sort_array("shared"))
        .selectExpr(
            "set_id",
            "size",
            "ordered.shingle AS shingles",
            "ordered.count AS frequencies",
        )
    )
