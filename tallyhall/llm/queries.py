"""Run the operators with production settings on a corpus: a directory with one ``<table>.parquet`` per table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.llm import (
    html_text,
    line_templates,
    mixing,
    packing,
    personal_data,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
)
from tallyhall.llm.decision_list import Rule
from tallyhall.llm.permutation_index import PermutationIndex
from tallyhall.llm.text import document_key

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SEQUENCE_LENGTHS = (512, 1024, 2048, CONTEXT_TOKENS)
MIX_DIMENSIONS = ("source", "lang", "topic")
MIX_EXPONENT = 0.5
MIX_BUDGET_SHARE = 0.5
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PASSAGE_BYTES = 50
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, and set a small Arrow batch size unless the session already configures one."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def with_tokens(docs: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` using the production tokenizer in ``$TOKENIZER_DIR``."""
    return token_counts.with_token_counts(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Add the columns needed for data mixing: ``n_tokens``, ``topic`` and the ``document`` sampling key."""
    return with_tokens(docs).withColumns(
        {"topic": mixing.keyword_topic("text"), "document": document_key()}
    )


def build_tempered_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build a sampling mixture that keeps half the tokens and rebalances sources, languages and topics."""
    cells = docs.groupBy(*MIX_DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens"))
    with scratch_folder(docs.sparkSession, "mixing") as scratch_dir:
        cells = materialize(cells, f"{scratch_dir}/cells")
        targets = mixing.compute_tempered_targets(cells, MIX_DIMENSIONS, MIX_EXPONENT)
        return mixing.calibrate(cells, targets, MIX_BUDGET_SHARE)


def train_quality_rules(spark: SparkSession, corpus_dir: str) -> list[Rule]:
    """Train a decision list on the corpus's labelled documents."""
    return quality.learn_quality_rules(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack document tokens into sequences of the production lengths and return their placements."""
    return packing.pack_documents(
        with_tokens(docs), packing.attention_costs(SEQUENCE_LENGTHS)
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    docs = with_mixing_columns(read_table(spark, corpus_dir, "documents"))
    metadata = materialize(
        docs.select("doc_id", *MIX_DIMENSIONS, "n_tokens", "document")
    )
    return mixing.with_selection(
        metadata, build_tempered_mixture(metadata), drawn_by=["document"]
    ).drop("document")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the rule that rejected it, if any."""
    classified = quality.with_quality(
        read_table(spark, corpus_dir, "documents"),
        train_quality_rules(spark, corpus_dir),
    )
    stat_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select(
        "doc_id",
        *(f"statistics.{name}" for name in stat_fields),
        "base_failed",
        "kept",
        "rejected_by",
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII spans, plus all spans including obfuscated ones."""
    annotated = personal_data.with_personal_data(
        read_table(spark, corpus_dir, "documents")
    )
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return annotated.select(
        "doc_id",
        *map(count_spans, personal_data.PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = with_tokens(read_table(spark, corpus_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the bytes removed from each document as duplicates of earlier ones, and a digest of the remainder."""
    deduped = suffix_dedup.remove_repeated_passages(
        read_table(spark, corpus_dir, "documents"), PASSAGE_BYTES
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = html_text.with_main_text(read_table(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def texts_without_templates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text without recurring template lines, and the number of lines removed."""
    return line_templates.drop_recurring_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def sequence_placements(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return pack_training_sequences(read_table(spark, corpus_dir, "documents"))
