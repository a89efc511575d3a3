import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhall.core import joins
from tallyhall.llm import queries
from tallyhall.llm.mixing import (
    calibrate,
    keyword_topic,
    compute_tempered_targets,
    with_selection,
)
from tests.llm.corpus import make_edge_case_rows, table

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [7, 2, 1])[0]
        lang = rng.choices(
            ["en", "fr", None], [8, 1, 1] if source == "web" else [2, 2, 1]
        )[0]
        rows.append(
            (
                doc_id,
                None,
                source,
                lang,
                rng.randrange(3),
                rng.choice([None, -5, 40, 100, 300]),
            )
        )
    return table(spark, rows, SCHEMA)


def sum_tokens_by(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += max(row.n_tokens or 0, 0) * (
            row[weight_col] if weight_col else 1
        )
    return totals


def compute_shares(totals):
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_calibration_meets_all_marginal_targets(docs):
    mixture = calibrate(docs.withColumn("levels", F.lit(1)), TARGETS, 0.3)
    rows = with_selection(docs.withColumn("selected", F.lit("old")), mixture).collect()
    assert mixture.gap < 1e-6 and all(0 <= row.probability <= 1 for row in rows)
    for weight_col, tolerance in (("probability", 1e-6), ("selected", 0.025)):
        assert compute_shares(
            sum_tokens_by(rows, "source", weight_col)
        ) == pytest.approx(TARGETS["source"], abs=tolerance)
        assert compute_shares(sum_tokens_by(rows, "lang", weight_col))[
            "en"
        ] == pytest.approx(0.6, abs=tolerance)
        assert compute_shares(
            sum_tokens_by(rows, "topic", weight_col)
        ) == pytest.approx({0: 0.25, 1: 0.25, 2: 0.5}, abs=tolerance)
        sampled_fraction = (
            sum_tokens_by(rows, "lang", weight_col).total()
            / sum_tokens_by(rows, "lang", None).total()
        )
        assert sampled_fraction == pytest.approx(0.3, abs=tolerance)
    repartitioned_rows = (
        with_selection(docs.repartition(5), mixture).filter("selected").collect()
    )
    assert {row.doc_id for row in repartitioned_rows} == {
        row.doc_id for row in rows if row.selected
    }


def test_scarce_source_is_fully_sampled_and_untargeted_source_is_excluded(docs):
    mixture = calibrate(
        docs, {"source": {"web": 0.2, "books": 0.7, "absent": 0.1}}, 0.5
    )
    probabilities = dict(
        with_selection(docs, mixture)
        .select("source", "probability")
        .distinct()
        .collect()
    )
    assert probabilities == pytest.approx(
        {"web": 0.3 / 0.7, "books": 1, None: 0}, abs=0.02
    )


def test_conflicting_targets_report_gap_and_prioritize_first_dimension(spark):
    docs = table(
        spark, [(1, "", "a", "en", 0, 100), (2, "", "b", "fr", 0, 100)], SCHEMA
    )
    mixture = calibrate(
        docs, {"source": {"a": 0.8, "b": 0.2}, "lang": {"en": 0.2, "fr": 0.8}}, 0.5
    )
    assert mixture.gap == pytest.approx(0.6)
    assert [
        row.probability for row in with_selection(docs, mixture).collect()
    ] == pytest.approx([0.8, 0.2])


def test_tempered_targets_include_every_value_with_tokens(spark):
    token_counts = {"a": 1600, None: 900, "c": 100, "b": 100, "d": 100, "e": None}
    docs = table(spark, list(token_counts.items()), "source string, n_tokens long")
    targets = dict(compute_tempered_targets(docs, ["source"], 0.5)["source"].collect())
    assert targets == {"a": 0.4, None: 0.3, "b": 0.1, "c": 0.1, "d": 0.1}


def test_long_tail_sources_are_calibrated_individually(spark):
    token_counts = {f"large {n}": 1_000_000 for n in range(101)} | {
        f"small {n}": 100 for n in range(1000)
    }
    docs = table(
        spark,
        [(0, "", source, "en", 0, tokens) for source, tokens in token_counts.items()],
        SCHEMA,
    )
    probabilities = dict(
        with_selection(docs, queries.build_tempered_mixture(docs))
        .select("source", "probability")
        .collect()
    )
    large_source_rate = (sum(token_counts.values()) / 2 - 1000 * 100) / (
        101 * 1_000_000
    )
    assert probabilities == pytest.approx(
        {
            source: 1 if tokens == 100 else large_source_rate
            for source, tokens in token_counts.items()
        }
    )


def test_distributed_calibration_matches_in_memory_probabilities(spark, monkeypatch):
    cells = [
        (f"site {n}", lang, 900 + n + n * k % 50)
        for n in range(120)
        for k, lang in enumerate(["en", "fr", None])
    ]
    cells += [
        (None, "en", 1),
        (None, "fr", 1),
        ("empty", "en", 0),
        ("site 0", "unwanted", 5),
    ]
    docs = table(
        spark,
        [
            (n, "", source, lang, 0, tokens)
            for n, (source, lang, tokens) in enumerate(cells)
        ],
        SCHEMA,
    )
    targets = {
        **compute_tempered_targets(docs, ["source"], 0.5),
        "lang": {"en": 0.4, "unwanted": 0},
    }
    in_memory = dict(
        with_selection(docs, calibrate(docs, targets, 0.5))
        .select("doc_id", "probability")
        .collect()
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    mixture = calibrate(docs, targets, 0.5)
    selection_df = with_selection(docs, mixture)
    assert mixture.gap < 1e-6 and selection_df.columns == [
        *docs.columns,
        "probability",
        "selected",
    ]
    assert dict(
        selection_df.select("doc_id", "probability").collect()
    ) == pytest.approx(in_memory, abs=1e-9)


@pytest.mark.parametrize("rows", [[], [(None,) * 6] * 2])
def test_rows_without_tokens_are_all_selected(spark, rows):
    docs = table(spark, rows, SCHEMA)
    mixture = calibrate(
        docs, compute_tempered_targets(docs, ["source", "lang"], 0.5), 0.5
    )
    assert [row.selected for row in with_selection(docs, mixture).collect()] == [
        True
    ] * len(rows)


def test_texts_with_the_same_keyword_share_a_topic(spark):
    rows = [
        (1, "Harvests and harvests of potatoes"),
        (2, "the the the harvests"),
        (3, "no long word"),
        *make_edge_case_rows(),
    ]
    topics = dict(
        table(spark, rows).select("doc_id", keyword_topic("text", 1000)).collect()
    )
    assert topics[1] == topics[2] != topics[906] and topics[3] is topics[901] is None


def test_corpus_mixture_matches_tempered_shares(spark, medium_dataset):
    rows = queries.source_mixture(spark, medium_dataset).collect()
    assert len(rows) == queries.read_table(spark, medium_dataset, "documents").count()
    for dimension in queries.MIX_DIMENSIONS:
        expected = Counter(
            {
                value: tokens**0.5
                for value, tokens in sum_tokens_by(rows, dimension, None).items()
            }
        )
        assert compute_shares(
            sum_tokens_by(rows, dimension, "probability")
        ) == pytest.approx(compute_shares(expected), abs=0.01)
