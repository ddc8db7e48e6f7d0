"""Tests for the shared operator contract, query parity with reference SQL, and the corpus pipeline."""

import random
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from evenkeel.llm import queries, sql
from evenkeel.llm.__main__ import all_queries, main
from evenkeel.llm.decision_list import DecisionList
from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.html_extraction import extract_main_text
from evenkeel.llm.line_dedup import drop_common_lines
from evenkeel.llm.near_duplicates import drop_near_duplicates
from evenkeel.llm.packing import pack_pieces
from evenkeel.llm.pii import sanitise
from evenkeel.llm.quality import apply_quality_rules
from evenkeel.llm.secret_scan import find_secrets
from evenkeel.llm.substring_dedup import remove_repeats
from evenkeel.llm.tables import load
from evenkeel.llm.tokenizing import ID_TYPE
from evenkeel.llm.toxicity import ToxicityModel, score_toxicity
from evenkeel.llm.vocabularies import BYTE_RANKS, WORD_TOKENIZER, vocabulary_path
from evenkeel.plans.materialize import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_random_text,
)
from tests.support import assert_same_rows, collect_rows, write_parquet_file

QUERIES = list(all_queries().values())
SCHEMAS = {
    "documents": "doc_id bigint, text string, kept string, others string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
OPERATORS = {
    "quality": lambda docs: apply_quality_rules(docs, DecisionList()),
    "html": lambda docs: extract_main_text(docs.withColumn("html", col("text")), True),
    "passages": lambda docs: remove_repeats(docs, 8),
    "packing": lambda docs: pack_pieces(
        docs.withColumn("length", lit(8)), 8
    ).withColumn("sequence_id", lit(0)),
    "toxicity": lambda docs: score_toxicity(docs, ToxicityModel(("row",), (9.0,), 0.1)),
    "pii": sanitise,
    "near": drop_near_duplicates,
    "leaks": lambda docs: find_contamination(
        docs, docs.selectExpr("1 AS item_id", "'same row' AS text")
    ),
    "secrets": lambda docs: find_secrets(docs, vocabulary_path(BYTE_RANKS)),
    "lines": lambda docs: drop_common_lines(docs, 2),
}
INTERNAL_COLUMN_NAMES = "key _key _fields _lines _page _characters _leads count start end node size bucket row draw".split()


def write_corpus_folder(folder, **tables):
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            folder / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(schema)
        )
    return str(folder)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_extra_columns_and_overwrites_output_columns(spark, name):
    docs = documents(spark, EDGE_CASE_ROWS)
    baseline_df = OPERATORS[name](docs)
    extra_columns = {
        column: lit("mine")
        for column in {*baseline_df.columns, *INTERNAL_COLUMN_NAMES} - {*docs.columns}
    }
    result_df = OPERATORS[name](docs.withColumns(extra_columns))
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *INTERNAL_COLUMN_NAMES]
    )
    expected = [
        (*row, *["mine"] * len(INTERNAL_COLUMN_NAMES))
        for row in collect_rows(baseline_df)
    ]
    assert_same_rows(
        result_df.select(*baseline_df.columns, *INTERNAL_COLUMN_NAMES), expected
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus_folder(tmp_path))) == []


@pytest.mark.parametrize("query", QUERIES)
def test_all_null_rows_produce_non_null_results(spark, tmp_path, query):
    null_tables = {
        name: [(None,) * (schema.count(",") + 1)] * 2
        for name, schema in SCHEMAS.items()
    }
    result_df = query(spark, write_corpus_folder(tmp_path, **null_tables)).drop(
        "doc_id", "page_id", "url", "component_id", "rule"
    )
    assert [None in row for row in collect_rows(result_df)] == [False, False]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.common_lines, sql.COMMON_LINES),
        (queries.benchmark_leaks, sql.BENCHMARK_LEAKS),
    ],
    ids=["common_lines", "benchmark_leaks"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    result_df = query(spark, data_dir)
    expected = connection.execute(statement)
    assert result_df.columns == [name for name, *_ in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def test_cli_writes_full_result(spark, tmp_path, path):
    duplicates = [(doc_id, "a b", "", "", 3) for doc_id in (4, 5)]
    main(["near_duplicates", write_corpus_folder(tmp_path, documents=duplicates), path])
    assert_same_rows(spark.read.parquet(path), [(4, 1, 4, 1), (5, 1, 4, 1)])


def test_near_duplicates_counts_only_direct_neighbors(spark, tmp_path):
    chain = [
        (start, " ".join(f"word{i}" for i in range(start, start + 23)), "", "", 0)
        for start in range(3)
    ]
    components_df = queries.near_duplicates(
        spark,
        write_corpus_folder(tmp_path, documents=[*chain, (3, "alone", "", "", 0)]),
    )
    assert_same_rows(
        components_df, [(0, 20, 0, 1), (1, 20, 0, 2), (2, 20, 0, 1), (3, 1, 3, 0)]
    )


def test_pipeline_stages_handle_edge_cases_and_preserve_extra_columns(spark, tmp_path):
    long_row = (1, generate_random_text(random.Random(0), 200_000))
    rows = [*EDGE_CASE_ROWS, long_row, long_row]
    extra_columns = {
        name: lit("mine")
        for name in ("kept", "n_lines", "items", "others", "length", "a.b")
    }
    docs = materialize(documents(spark, rows).withColumns(extra_columns))
    folder = write_corpus_folder(tmp_path, benchmark=[(0, "one ID")])
    expected_by_stage = {
        "quality_rules": [long_row, long_row],
        "line_dedup": [(doc_id, text or "") for doc_id, text in rows],
        "near_duplicates": dict.fromkeys(rows),
        "decontamination": [row for row in rows if row[1] != "one id"],
    }
    stages = dict(corpus_pipeline.STAGES)
    for name, expected_rows in expected_by_stage.items():
        result_df = stages[name](spark, docs, folder)
        assert result_df.columns == docs.columns
        assert_same_rows(
            result_df, [(*row, *["mine"] * len(extra_columns)) for row in expected_rows]
        )
    first_pieces_df = stages["packing"](spark, docs, folder).filter("piece = 0")
    assert_same_rows(first_pieces_df.select("doc_id"), [row[:1] for row in rows])


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    question = generate_random_text(rng, 12)
    high_quality = {doc_id: generate_random_text(rng, 200) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_random_text(rng, 200).replace(" ", "### ")
        for doc_id in range(100, 115)
    } | {115: None, 116: "short"}
    texts = {
        **high_quality,
        **low_quality,
        200: apply_random_edits(rng, high_quality[7], 2),
        300: f"{generate_random_text(rng, 100)} {question}",
    }
    folder = write_corpus_folder(
        tmp_path,
        documents=[
            (doc_id, text and f"{text}\nAll rights reserved.", "a", None, 0)
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in high_quality), 0)
            for doc_id in [*range(30), *range(100, 112)]
        ],
        benchmark=[(0, question)],
    )
    docs = source_df = load(spark, folder, "documents")
    for (_, stage), remaining_ids in zip(
        corpus_pipeline.STAGES, [{200, 300}, {200, 300}, {300}, set()]
    ):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        assert sorted(doc_id for doc_id, *_ in collect_rows(docs)) == sorted(
            {*high_quality, *remaining_ids}
        )
    assert_same_rows(
        docs,
        [(doc_id, text, "a", None, len(text)) for doc_id, text in high_quality.items()],
    )

    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    corpus_pipeline.main([folder, str(tmp_path / "packed")])
    packed = collect_rows(
        spark.read.parquet(str(tmp_path / "packed")).select("doc_id", "ids")
    )
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in high_quality.items()
    }
    assert {
        doc_id: np.frombuffer(ids, ID_TYPE).tolist() for doc_id, ids in packed
    } == expected
