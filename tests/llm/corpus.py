"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from tests.support import data_folder
from velotally.frames import create_small_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's we'll THEY'RE 'tis ''s !'s 'r 'l I'd've",
    "two  blanks,   three\n\nlines\r\n \u00a0no-break\u2003\u2003em\x85next\x1cfile  ",
    "naïve Ünïcödé e\u0301 J\u030c İstanbul ΟΔΟΣ. ß ǅ 漢字かな 😀👩‍👩‍👧 ١٢٣ ½ x²",
    "nul\x00byte \ufffd \ufeff \U0010ffff \U0001e5d0",
    "<|endoftext|>",
    "before <|endoftext|>'s  <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endof",
    "text|> 3.14, 1,000. a.b,c...d.'s end.",
    "a" * 301 + " " + "ab" * 200 + " " + "=" * 333 + " " * 70 + "0" * 99,
]


def make_documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return create_small_df(
        spark, zip(ids, texts, strict=True), "doc_id long, text string"
    )


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def sample_texts(scale_factor: str = "sf0.001") -> list[str]:
    """Return a sample dataset's texts in ID order. IDs must be consecutive, starting at 0."""
    table = pq.read_table(f"{data_folder(scale_factor)}/documents.parquet").sort_by(
        "doc_id"
    )
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def random_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n)
    ]


def random_prose(rng: random.Random, n: int) -> str:
    """Generate ``n`` words of random text, realistic enough to pass the quality rules."""
    words = random_words(rng, n)
    words[::4] = rng.choices(["the", "of", "and"], k=len(words[::4]))
    return " ".join(words)


# Covers null and duplicate IDs, duplicate rows, and a text larger than 1 MB.
EDGE_CASE_CORPUS_TEXTS = [
    *EDGE_CASE_TEXTS,
    *[random_prose(random.Random(19), 90)] * 3,
    random_prose(random.Random(20), 200_000),
]
EDGE_CASE_CORPUS_IDS = [
    None,
    None,
    2,
    2,
    *range(4, len(EDGE_CASE_TEXTS)),
    50,
    50,
    None,
    -(2**63),
]
