"""Test the corpus pipeline on a synthetic corpus that exercises every stage, and on the sample documents."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import (
    CLASHING_NAMES,
    collect_sorted_by_id,
    replace_words,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_arrow_table, create_df, read_input_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(100, 16)


@pytest.fixture
def data_dir(spark, tmp_path):
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_ITEM)], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir, tmp_path):
    texts = {
        1: generate_text(1, 200),
        2: "12345 !!!",
        3: None,
        4: "xq zzy qqx jjc",
        5: replace_words(generate_text(1, 200), [70]),
        6: f"{generate_text(6, 90)}\n{generate_text(1, 60)}",
        7: generate_text(1, 25),
        8: f"{generate_text(8, 90)} {replace_words(BENCHMARK_ITEM, [5])}",
        9: f"  {generate_text(9, 40_000)}\n",
        None: generate_text(10, 50),
    }
    rows = [
        (doc_id, text, "aa" if doc_id in (1, 9) else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df, dropped_ids = (
        with_clashing_columns(create_df(spark, [rows[0], *rows], DOCUMENTS_SCHEMA)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CLASHING_NAMES,
        ]
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = [
            row.doc_id
            for row in collect_sorted_by_id(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert list(dropped_ids.values()) == [[2, 3, 4], [1, 5], [7], [8], []]

    output_rows = collect_sorted_by_id(docs_df)
    assert [row.text for row in output_rows] == [
        texts[1],
        generate_text(6, 90) + "\n",
        texts[9],
        texts[None],
    ]
    assert all(
        row.n_chars == len(row.text) and row.n_tokens == len(row.token_ids) > 0
        for row in output_rows
    )
    assert all(row.round_trip for row in output_rows) and preserves_clashing_columns(
        output_rows
    )


def test_resumes_from_failed_stage_unless_input_changed(
    spark, data_dir, tmp_path, monkeypatch
):
    started_stages = []

    def run_pipeline(second_expr):
        def make_stage(name, text_expr):
            def apply(spark, docs_df, sf_dir):
                started_stages.append(name)
                return docs_df.selectExpr(f"{text_expr} AS text")

            return name, apply

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "upper(text)"), make_stage("second", second_expr)],
        )
        return [
            row.text
            for row in corpus_pipeline.run(
                spark, data_dir, str(tmp_path / "work")
            ).collect()
        ]

    pq.write_table(
        create_arrow_table([("old",)], "text string"), tmp_path / "documents.parquet"
    )
    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline("string(raise_error('stopped'))")
    assert run_pipeline("text || '!'") == run_pipeline("text || '!'") == ["OLD!"]
    assert started_stages == ["first", "second", "second"]
    pq.write_table(
        create_arrow_table([("newer",)], "text string"), tmp_path / "documents.parquet"
    )
    assert run_pipeline("text || '!'") == ["NEWER!"]


def test_empty_corpus_returns_no_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_deduplicates_and_decontaminates_sample_documents(spark, tiny_dir):
    texts = [row.text for row in corpus_pipeline.run(spark, tiny_dir).collect()]
    assert (
        len(set(texts))
        == len(texts)
        > 0.8 * len(read_input_rows(tiny_dir, "documents"))
    )
    assert not any(
        item["text"] in text
        for item in read_input_rows(tiny_dir, "benchmark")
        for text in texts
    )
