"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but
the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.llm import bpe
from velotally.llm.decontamination import drop_contaminated
from velotally.llm.jaccard import drop_near_duplicates
from velotally.llm.quality import drop_low_quality
from velotally.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from velotally.llm.secret_scan import redact_secrets
from velotally.llm.stages import run_stages
from velotally.session import build_session
from velotally.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID per near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item; null texts are kept."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present; null texts remain null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``ids`` and a ``round_trips`` flag for lossless decoding.

    Null text yields no token IDs. Input columns with these names, or ``decoded``, are overwritten.
    """
    encoded_df = bpe.encode(
        docs, get_tokenizer_path(BYTE_TOKENIZER), docs.columns, decoded=True
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing to Parquet between stages."""
    return run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Convert the documents in a data directory to a Parquet table of training tokens."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--master", help="Spark master, if not that of spark-submit")
    parser.add_argument("input", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="path of the result, which must not exist yet")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("velotally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    run_stages(spark, STAGES, args.input, args.output)


if __name__ == "__main__":
    main()
