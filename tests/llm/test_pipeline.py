"""Tests for the pipeline stages on injected bad documents, edge-case rows and empty input."""

from functools import partial

import pytest

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, rows
from viewmart.llm import jobs
from viewmart.operators.execution import run_concurrently

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_QUESTION = "which of these ten invented words comes last in the made up list"


def make_document(doc_id, text):
    return doc_id, text, "en", None, text and len(text) or 0


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(docs):
        make_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        make_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id BIGINT, text STRING"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_drops_bad_documents_and_packs_clean_ones(spark, rng, folder_of):
    clean_texts = [generate_prose(rng, 200) for _ in range(20)]
    bad_texts = [
        clean_texts[0].replace(" ", "$$$ "),
        clean_texts[1],
        replace_random_words(rng, clean_texts[2].replace("\n", " "), 2),
        f"{generate_prose(rng, 200)} {BENCHMARK_QUESTION}.",
    ]
    sf_dir = folder_of(
        [make_document(*record) for record in enumerate(clean_texts + bad_texts)]
    )
    assert rows(corpus_pipeline.run(spark, sf_dir), "doc_id") == list(zip(range(20)))


def test_every_stage_handles_edge_case_rows(spark, rng, folder_of):
    base_doc = make_document(1, generate_prose(rng, 120))
    unique_text = generate_prose(rng, 120)
    long_doc = make_document(2, generate_prose(rng, 30_000))
    null_id_doc = make_document(None, generate_prose(rng, 120))
    overlapping_doc = make_document(3, f"{unique_text}\n{base_doc[1]}")
    contaminated_doc = make_document(
        4, f"{generate_prose(rng, 120)} {BENCHMARK_QUESTION}."
    )
    blank_docs = [make_document(5, None), make_document(6, ""), (None,) * 5]
    docs = [
        base_doc,
        base_doc,
        long_doc,
        null_id_doc,
        overlapping_doc,
        contaminated_doc,
        *blank_docs,
    ]
    docs_df = with_conflicting_columns(make_df(spark, docs, DOCUMENT_SCHEMA))
    sf_dir = folder_of([])

    def run_stage(stage):
        result_df = stage(spark, docs_df, sf_dir)
        return result_df.columns, rows(result_df)

    *filter_results, packing_result = run_concurrently(
        spark, [partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES]
    )
    expected = [
        docs[:-3],
        [
            base_doc,
            long_doc,
            null_id_doc,
            make_document(3, unique_text),
            contaminated_doc,
            *blank_docs,
        ],
        docs[1:],
        [doc for doc in docs if doc != contaminated_doc],
    ]
    assert filter_results == [
        (list(corpus_pipeline.DOCUMENT_COLUMNS), sort_rows(stage_docs))
        for stage_docs in expected
    ]
    assert [piece[:1] for piece in packing_result[1] if piece[1] == 0] == sort_rows(
        doc[:1] for doc in docs
    )


def test_empty_input_produces_empty_output(spark, folder_of):
    sf_dir = folder_of([])
    queries = [
        corpus_pipeline.run,
        jobs.personal_data,
        jobs.token_counts,
        jobs.suffix_array_dedup,
    ]

    def count_rows(query):
        return query(spark, sf_dir).count()

    assert run_concurrently(
        spark, [partial(count_rows, query) for query in queries]
    ) == [0] * len(queries)
