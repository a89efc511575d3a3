"""Turn raw documents into packed training sequences using five stages from ``tallyhall.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full
output of the previous stage. All but the last return only the ``documents`` columns. Nulls, duplicate rows
and ties are handled by the underlying operator, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.core.session import build_session
from tallyhall.core.storage import exists, materialize, rename, scratch_folder
from tallyhall.llm import line_templates, mixing, quality, queries, simhash
from tallyhall.llm.queries import DOCUMENT_COLUMNS
from tallyhall.llm.text import NON_SPACE


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or the rules trained on the corpus labels."""
    scored_df = quality.with_quality(
        docs.select(*DOCUMENT_COLUMNS), queries.train_quality_rules(spark, sf_dir)
    )
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines and drop any documents that become blank as a result.

    Each template is kept in its first document, so a cluster of near-duplicates retains one intact member.
    """
    deduped_df = line_templates.drop_recurring_lines(
        docs.select(*DOCUMENT_COLUMNS), keep_first=True
    )
    is_unchanged = F.col("n_dropped_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(NON_SPACE))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics."""
    annotated_df = queries.with_mixing_columns(docs.select(*DOCUMENT_COLUMNS))
    selection_df = mixing.with_selection(
        annotated_df,
        queries.build_tempered_mixture(annotated_df),
        drawn_by=["document"],
    )
    return selection_df.filter("selected").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.pack_training_sequences(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_template_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def build(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run all stages on the corpus and write each output to ``out_dir`` under the stage name.

    The last stage's placements refer to the text produced by the previous stage. Outputs are committed
    atomically and existing ones are reused, so a rerun resumes where a failed run stopped. Use a new
    ``out_dir`` whenever the corpus changes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        path = f"{out_dir}/{name}"
        if not exists(spark, path):
            with scratch_folder(spark, "_writing", out_dir) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                rename(spark, f"{staging_dir}/{name}", path)
        docs = results[name] = spark.read.parquet(path)
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return only the final stage's output. Intermediates are staged in the checkpoint directory, then deleted."""
    with scratch_folder(spark, "corpus") as temp_dir:
        *_, placements_df = build(spark, sf_dir, temp_dir).values()
        return materialize(placements_df)


def main(argv: Sequence[str] | None = None) -> None:
    """Build a training corpus from the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="folder for the result of every stage; finished stages are reused"
    )
    options = parser.parse_args(argv)
    for name, df in build(
        build_session("corpus-pipeline"), options.corpus, options.out
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
