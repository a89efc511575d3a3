import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.llm import queries
from tallyhall.llm.token_counts import Vocabulary, with_token_counts
from tests.llm.corpus import TOKENIZER_PATH, sort_rows, make_edge_case_rows, table

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=TOKENIZER_PATH)
VOCABULARY = Vocabulary.load(TOKENIZER_PATH)


def expected_counts(text):
    return len((text or "").encode()), len(REFERENCE_TOKENIZER.encode(text or ""))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.text(" ▁\n\r;){aeinst=-<>/é日本"), min_size=1, max_size=8)
)
def test_batch_token_counts_match_sentencepiece(texts):
    assert VOCABULARY.count(pa.array(texts)).to_pylist() == [
        expected_counts(text)[1] for text in texts
    ]


@pytest.mark.parametrize("length", [127, 128, 129, 30_001])
def test_long_unbroken_runs_match_sentencepiece(length):
    letters = "".join(random.Random(length).choices("aeinrst", k=length))
    texts = [" " * length, " " * length + "x", "a" * length, "=-" * length, letters]
    assert VOCABULARY.count(pa.array(texts)).to_pylist() == [
        expected_counts(text)[1] for text in texts
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [*make_edge_case_rows(), (1, "<s>special</s> <unk> <0x41>")]
    result_df = with_token_counts(
        table(spark, rows).withColumn("n_tokens", F.lit("old")), TOKENIZER_PATH
    )
    actual = result_df.select("doc_id", "n_bytes", "n_tokens").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    assert with_token_counts(table(spark, []), TOKENIZER_PATH).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert with_token_counts(docs, TOKENIZER_PATH).first()[1:] == (
        3,
        len(REFERENCE_TOKENIZER.encode("a�b")),
    )


def test_corpus_token_counts_match_sentencepiece(spark, medium_dataset):
    docs = queries.read_table(spark, medium_dataset, "documents").collect()
    expected = [
        (doc.doc_id, *expected_counts(doc.text), expected_counts(doc.text)[1] > 4096)
        for doc in docs
    ]
    assert sort_rows(
        queries.document_token_counts(spark, medium_dataset).collect()
    ) == sort_rows(expected)
