import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.llm import arrays, queries
from tallyhall.llm.suffix_dedup import assign_shards, remove_repeated_passages
from tallyhall.llm.suffix_merge import common_prefix_lengths, merge_runs, tail_mask
from tests.llm.corpus import sort_rows, make_edge_case_rows, generate_text, table


def reference_suffix_dedup(rows, window_size=50):
    rows, min_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_doc_ids.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def run_suffix_dedup(docs, *args):
    results = remove_repeated_passages(docs, *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), min_size=1), min_size=1
    )
)
def test_loser_tree_merges_prefix_compressed_runs(runs):
    strings = np.array([string for run in runs for string in sorted(run)], np.uint8)
    bounds = arrays.lengths_to_bounds([len(run) for run in runs])
    run_lcp = common_prefix_lengths(strings, bounds[:-1])
    order, merged_lcp = merge_runs(
        bounds, run_lcp, strings * tail_mask(run_lcp, np.full(len(strings), 4), 4)
    )
    assert sorted(order) == list(range(len(strings))) and strings[
        order
    ].tolist() == sorted(strings.tolist())
    assert merged_lcp.tolist() == common_prefix_lengths(strings[order]).tolist()


@pytest.mark.parametrize(
    ("size", "crowd"), [(1, 1000), (7, 1000), (13, 2), (50, 1000), (50, 3)]
)
def test_spliced_texts_match_brute_force_with_and_without_anchor_skew_handling(
    spark, size, crowd
):
    rng = random.Random(size)
    base_text = "".join(rng.choices("ab\x00é", k=1500)) + "a" * 200 + "ab" * 100

    def make_spliced_text():
        starts = rng.sample(range(len(base_text)), rng.randrange(4))
        return "".join(
            base_text[start : start + rng.randrange(3 * size + 2)] for start in starts
        )

    rows = [(rng.randrange(-50, 150), make_spliced_text()) for _ in range(200)]
    assert run_suffix_dedup(table(spark, rows), size, 2000, crowd) == sort_rows(
        reference_suffix_dedup(rows, size)
    )


def test_handles_edge_case_rows_boundary_lengths_and_column_collisions(spark):
    text = generate_text("limits").encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(),
        (1, text),
        (2, text[:49]),
        (3, text[49:98]),
        (4, f"<{text[:50]}{text[100:150]}>{text[7:57]}"),
        (5, generate_text("own", 20) * 3),
        (None, text),
        (999, generate_text("no id") + generate_text("long", 150_000)[5000:700_000]),
    ]
    docs = table(spark, rows).withColumns({"shard": F.lit("old"), "kept": F.lit(1)})
    assert run_suffix_dedup(docs) == sort_rows(reference_suffix_dedup(rows))
    assert run_suffix_dedup(table(spark, [])) == []


def test_heavily_duplicated_rows_are_spread_across_shards(spark):
    duplicate_text = generate_text("common", 30)
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(300)] + [
        (-1, duplicate_text[:70]),
        (999, duplicate_text),
    ]
    rows += [(500, duplicate_text)] * 400 + [(None, None)] * 400
    docs = table(spark, rows)
    sharded_rows = assign_shards(docs.fillna(""), 10_000)[0].collect()
    hot_key_rows = [row for row in sharded_rows if row.doc_id == 500]
    assert sum(row.copies for row in sharded_rows) == len(rows)
    assert len(hot_key_rows) < 20 and len({row.shard for row in hot_key_rows}) > 3
    assert run_suffix_dedup(docs, 50, 10_000) == sort_rows(reference_suffix_dedup(rows))


def test_corpus_report_matches_brute_force_and_reuses_shuffle(spark, small_dataset):
    docs = (
        queries.read_table(spark, small_dataset, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_suffix_dedup(docs)
    ]
    report = queries.repeated_passage_report(spark, small_dataset)
    assert sort_rows(report.collect()) == sort_rows(expected)
    assert (
        report._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
