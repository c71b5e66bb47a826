"""End-to-end tests for the corpus pipeline and the built-in queries, including edge cases and empty tables."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from saldo.catalog import discover_queries
from saldo.concurrency import run_concurrently
from saldo.llm import queries
from saldo.llm.tasks import ddl_to_arrow_schema
from saldo.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import get_sample_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}

# The junk documents and the credential are synthetic.
CLEAN_DOCS = {n: generate_text(n, 60 + 9 * n) for n in range(80)}
JUNK_DOCS = {
    100 + n: generate_text(100 + n, 60 + n).replace(" ", "$$$ ") for n in range(40)
}
BENCHMARK_ITEM = generate_text(500, 30)
SHOULD_FILTER_DOCS = {
    200: CLEAN_DOCS[5],
    201: f"{CLEAN_DOCS[79]} bo",
    202: f"{generate_text(202, 90)} {BENCHMARK_ITEM}",
    203: f"{generate_text(203, 600)} password: not-a-real-one",
}


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, ddl in TABLE_SCHEMAS.items():
        schema = ddl_to_arrow_schema(ddl)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    rows = [
        *(CLEAN_DOCS | JUNK_DOCS | SHOULD_FILTER_DOCS).items(),
        *EDGE_CASE_ROWS,
        (7, CLEAN_DOCS[7]),
    ]
    return write_tables(
        tmp_path,
        documents=[
            (doc_id, text, text and "xx", None, len(text or ""))
            for doc_id, text in rows
        ],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | JUNK_DOCS
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def run_all_queries(spark, data_dir: str) -> dict[str, list]:
    queries_by_name = discover_queries(queries.__name__)
    jobs = [
        lambda query=query: query(spark, data_dir).collect()
        for query in queries_by_name.values()
    ]
    return dict(zip(queries_by_name, run_concurrently(spark, jobs)))


def test_pipeline_packs_clean_documents_and_removes_intermediate_data(spark, corpus):
    existing_scratch_dirs = set(Path(get_checkpoint_dir(spark)).glob("saldo-scratch-*"))
    pieces = (
        corpus_pipeline.run(spark, corpus)
        .filter("doc_id BETWEEN 0 AND 899")
        .orderBy("piece")
        .collect()
    )
    assert (
        len(
            set(Path(get_checkpoint_dir(spark)).glob("saldo-scratch-*"))
            - existing_scratch_dirs
        )
        == 1
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokens_by_doc = {
        row.doc_id: b"".join(
            piece.ids for piece in pieces if piece.doc_id == row.doc_id
        )
        for row in pieces
    }
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1])
        for doc_id, token_bytes in tokens_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        203: SHOULD_FILTER_DOCS[203].replace("not-a-real-one", "[REDACTED]")
    }


def test_every_query_returns_rows_for_every_document(spark, corpus):
    results = run_all_queries(spark, corpus)
    for name, rows in results.items():
        assert {row.doc_id for row in rows} == {
            *CLEAN_DOCS,
            *JUNK_DOCS,
            *SHOULD_FILTER_DOCS,
            *dict(EDGE_CASE_ROWS),
        }, name
    for name, fold in {
        "language_model_scores": (2, 7),
        "quality_scores": (0, 5),
    }.items():
        for doc_id, held_out, *_ in results[name]:
            assert held_out == (
                doc_id is not None and zlib.crc32(b"%d" % doc_id) % fold[1] == fold[0]
            )
    (finding,) = (row for row in results["secret_findings"] if row.spans)
    assert finding[:4] == (203, 1, 0, 0)
    assert (
        finding.spans
        == f"assign:{len(SHOULD_FILTER_DOCS[203]) - 24}:{len(SHOULD_FILTER_DOCS[203])}"
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert not any(run_all_queries(spark, data_dir).values())
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_folder("sf0.01")
    for query, table, is_correct_expr in [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ]:
        ground_truth_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        eval_df = (
            query(spark, data_dir).filter("held_out").join(ground_truth_df, "doc_id")
        )
        assert eval_df.selectExpr(f"avg(int({is_correct_expr}))").first()[0] > 0.95
