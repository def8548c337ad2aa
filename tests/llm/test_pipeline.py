"""Tests for each stage of the corpus pipeline. All documents, and the credential in one of them, are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from storetally.storage import materialize
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted_tuples


@pytest.fixture
def corpus_dir(tmp_path):
    def write_corpus(documents=(), labels=(), benchmark=()):
        tables = {
            "documents": (DOCS_SCHEMA, documents),
            "labels": (LABELS_SCHEMA, labels),
            "benchmark": (BENCHMARK_SCHEMA, benchmark),
        }
        for name, (schema, records) in tables.items():
            pq.write_table(
                make_arrow_table(schema, records), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus


def test_each_stage_produces_expected_output(spark, rows, corpus_dir):
    question = prose("question", 20)
    texts = {n: prose(n, 100) for n in range(60)} | {n: junk(n) for n in range(60, 70)}
    texts |= {
        70: texts[0],
        71: f"{texts[1]} more",
        72: f"{prose(72)} {question}",
        73: f"{prose(73)} password=hunter22",
    }
    labels = [(n, int(n < 60)) for n in range(70) if n % 4]
    data_dir = corpus_dir(labels=labels, benchmark=[(1, question)])
    docs = with_conflicting_columns(
        rows(
            DOCS_SCHEMA,
            *((n, text, "or", "cd"[n % 2], len(text)) for n, text in texts.items()),
            *EDGE_CASE_ROWS,
        )
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    filtered_df, deduplicated_df, decontaminated_df, redacted_df, mixed_df = results[1:]

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    for result, extra_ids in (
        (filtered_df, [70, 71, 72, 73, 9004, 9004, 9005]),
        (deduplicated_df, [72, 73, 9004, 9005]),
        (decontaminated_df, [73, 9004, 9005]),
        (redacted_df, [73, 9004, 9005]),
    ):
        assert collect_sorted_tuples(result, "doc_id") == [
            (doc_id,) for doc_id in (None, *range(60), *extra_ids)
        ]
    redacted_text = f"{prose(73)} password=[REDACTED]"
    assert collect_sorted_tuples(
        redacted_df.exceptAll(decontaminated_df), "doc_id", "text", "n_chars"
    ) == [(73, redacted_text, len(redacted_text))]
    # The long document is far larger than the other sources, so they are upsampled to the repeat limit.
    assert collect_sorted_tuples(
        mixed_df.filter(col("doc_id") == 73), "text", "copy_no"
    ) == [(redacted_text, 0), (redacted_text, 1), (redacted_text, 2)]
    assert mixed_df.select(*docs.columns).subtract(redacted_df).isEmpty()


@pytest.mark.parametrize(
    "name, kept",
    [
        ("near_duplicates", [None, 9001, 9004, 9005, 9006]),
        ("decontamination", [None, 9001, 9002, 9003, 9004, 9004, 9005, 9006]),
        ("secret_scan", [None, 9001, 9002, 9003, 9004, 9004, 9005, 9006]),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, rows, corpus_dir, name, kept
):
    docs = with_conflicting_columns(rows(DOCS_SCHEMA, *EDGE_CASE_ROWS))
    data_dir = corpus_dir(benchmark=[(1, "never said"), (2, None)])
    actual = collect_sorted_tuples(
        dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    )
    assert [row[0] for row in actual] == kept and set(actual) <= set(
        collect_sorted_tuples(docs)
    )


def test_mixing_stage_handles_edge_case_rows_in_isolation(spark, rows, corpus_dir):
    docs = rows(DOCS_SCHEMA, *EDGE_CASE_ROWS).withColumns(
        {"copy_no": lit("mine"), "mix_source": lit("mine")}
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, corpus_dir())
    upsampled_rows = collect_sorted_tuples(
        mixed_df.filter(~col("source").eqNullSafe("b")),
        "doc_id",
        "copy_no",
        "mix_source",
    )
    assert upsampled_rows == [
        (doc_id, copy_no, source)
        for doc_id, source in ((None, "a"), (9006, None))
        for copy_no in range(3)
    ]


def test_handles_empty_corpus(spark, corpus_dir):
    mixed_df = corpus_pipeline.run(spark, corpus_dir())
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
        "mix_source",
    ]
