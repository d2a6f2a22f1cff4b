import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import collect_sorted_by_id, random_prose
from velotally.frames import create_small_df
from velotally.llm.queries import BYTE_TOKENIZER, get_tokenizer_path


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(21)
    clean, duplicate, sensitive, contaminated, benchmark_text = (
        random_prose(rng, n) for n in (80, 200, 80, 80, 30)
    )
    # The password is a fake test credential.
    texts = [
        clean,
        "too short",
        duplicate + " again",
        duplicate,
        duplicate,
        f"{sensitive} password=Xk29vLq7",
    ]
    texts += [f"{contaminated} {benchmark_text}", None, clean.upper()]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_small_df(spark, rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [(0, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result = collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = {0: clean, 2: texts[2], 5: f"{sensitive} password=[REDACTED]"}
    assert [
        (r.doc_id, tokenizer.decode(r.ids), r.n_chars, r.round_trips) for r in result
    ] == [(doc_id, text, len(text), True) for doc_id, text in expected.items()]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus, name, stage
):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    result_df = stage(spark, docs, odd_corpus)
    table = result_df.toArrow()
    assert -(2**63) in table["doc_id"].to_pylist() and set(
        table["row"].to_pylist()
    ) == {"x"}
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
