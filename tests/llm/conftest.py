import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_CORPUS_IDS,
    EDGE_CASE_CORPUS_TEXTS,
    make_documents,
)

CLASHING_NAMES = """
    row counts digest flips content matches findings redacted ids N_TOKENS kept size score held_out
    address best host rule text_ a.b
""".split()


def write_tables(docs, data_dir):
    extra_cols = {"lang": F.when(F.col("doc_id") > 3, "en")} | dict.fromkeys(
        CLASHING_NAMES, F.lit("x")
    )
    docs = docs.withColumns(extra_cols).coalesce(2)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pages_df = docs.withColumnsRenamed({"doc_id": "page_id", "text": "url"})
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    benchmark_df = docs.withColumnRenamed("doc_id", "item_id").where(
        "coalesce(length(text), 0) < 500"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(
        make_documents(spark, EDGE_CASE_CORPUS_TEXTS, EDGE_CASE_CORPUS_IDS),
        tmp_path_factory.mktemp("odd"),
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(make_documents(spark, []), tmp_path_factory.mktemp("empty"))
