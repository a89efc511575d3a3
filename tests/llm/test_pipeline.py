import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhall.core.storage import materialize
from tallyhall.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_rows, generate_text, table

NOTICE = "This notice is made up for the test."


def run_stages(spark, docs, dataset_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        colliding_df = docs.withColumns(
            {
                column: F.lit("old")
                for column in ("kept", "topic", "document", "n_tokens")
            }
        )
        docs = materialize(
            stage(spark, colliding_df, dataset_dir), f"{output_dir}/{name}"
        )
        yield docs


def test_each_stage_transforms_edge_case_rows(spark, medium_dataset, folder):
    rows = [(doc_id, f"{generate_text(doc_id, 200)}\n{NOTICE}") for doc_id in range(40)]
    rows += [
        (50, generate_text("copy", 3000)),
        (51, generate_text("copy", 3000) + " more"),
        (52, "spam " * 99),
        *make_edge_case_rows(),
    ]
    rows_with_metadata = [
        (*row, [None, "en"][n % 2], [None, "a", "b"][n % 3], None)
        for n, row in enumerate(rows)
    ]
    results = list(
        run_stages(
            spark,
            table(spark, rows_with_metadata, DOCUMENT_SCHEMA),
            medium_dataset,
            folder,
        )
    )
    assert all(
        result.dtypes == table(spark, [], DOCUMENT_SCHEMA).dtypes
        for result in results[:-1]
    )

    filtered, passage_deduped, doc_deduped, sampled, packed = (
        result.collect() for result in results
    )
    assert {row.doc_id for row in filtered} == {*range(40), 50, 51, None, 904, 906}
    assert len(passage_deduped) == len(filtered) and [
        row.doc_id for row in passage_deduped if NOTICE in row.text
    ] == [0]
    assert all(
        row.n_chars == len(row.text)
        for row in passage_deduped
        if row.doc_id in range(1, 40)
    )
    assert len(doc_deduped) == len(passage_deduped) - 2 and 51 not in {
        row.doc_id for row in doc_deduped
    }
    assert sampled and set(sampled) <= set(doc_deduped)
    assert {row.doc_id for row in packed} == {row.doc_id for row in sampled}


def test_empty_input_returns_no_rows(spark, medium_dataset, folder):
    assert all(
        result.isEmpty()
        for result in run_stages(
            spark, table(spark, [], DOCUMENT_SCHEMA), medium_dataset, folder
        )
    )


def test_output_is_a_sample_of_documents_passing_quality_filter(spark, medium_dataset):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, medium_dataset).collect()
    }
    passing_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, medium_dataset)
        .filter("kept")
        .collect()
    }
    assert packed_ids < passing_ids and 0.3 < len(packed_ids) / len(passing_ids) < 0.6


def test_failed_build_keeps_completed_stages_and_cli_resumes_from_them(
    spark, small_dataset, tmp_path, monkeypatch, capsys
):
    def take_first_three(spark, docs, sf_dir):
        return docs.orderBy("doc_id").limit(3)

    def fail(spark, docs, sf_dir):
        return docs.select(
            F.raise_error(F.col("doc_id").cast("string")).cast("long").alias("doc_id")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", take_first_three), ("second", fail)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.build(spark, small_dataset, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["first"]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", take_first_three)]
    )
    corpus_pipeline.main([small_dataset, str(tmp_path)])
    assert capsys.readouterr().out == "first: 3 rows\nsecond: 3 rows\n"
