from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from crosswind.llm import queries, tables
from crosswind.llm.tokens import vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

BENCHMARK_ITEM = prose("item", 30, "yy")


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in zip(range(100, 130), ["xx", "yy"] * 15)
    ]
    # The email address is synthetic test data.
    dirty_rows = [
        (200, clean_rows[0][1]),
        (201, f"{prose(201)} {BENCHMARK_ITEM}"),
        (202, f"{prose(202)} jo@mail.example.com"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *clean_rows, *dirty_rows]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes, dropped_ids = docs.dtypes, []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = tables.materialize_table(stage(spark, docs, folder))
        assert output_df.dtypes == expected_dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        docs = output_df
    assert dropped_ids == [[1, 2, 3, 4], [9, 200], [201], []]
    assert docs.filter("n_chars <> length(text)").isEmpty()

    token_ids = defaultdict(list)
    for doc_id, _, piece in collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder), "doc_id", "start", "ids"
    ):
        token_ids[doc_id] += np.frombuffer(piece, "<u4").tolist()
    assert token_ids.keys() == {
        doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
    }
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))
    assert tokenizer.decode(token_ids[202][:-1]) == f"{prose(202)} [EMAIL]"


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, [], clashing=False).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    documents(spark, [(1, "a"), (2, "b"), (3, "c")], clashing=False).write.parquet(
        f"{folder}/documents.parquet"
    )
    output_dir, calls = f"{folder}/output", []

    def run_first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def run_second_stage(spark, docs, sf_dir):
        calls.append("second")
        if calls.count("second") == 1:
            docs.write.parquet(f"{output_dir}/second/attempt-0")
            raise InterruptedError
        return docs.filter("doc_id < 3")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_stages(spark, folder, output_dir)
    paths = corpus_pipeline.run_stages(spark, folder, output_dir)

    assert collect_sorted_rows(spark.read.parquet(paths["second"]), "doc_id") == [(2,)]
    assert corpus_pipeline.run_stages(spark, folder, output_dir) == paths
    assert calls == ["first", "second", "second"]
