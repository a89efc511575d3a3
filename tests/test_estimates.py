"""Check that sample and sketch estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhall.operators import sampling, sketches
from tallyhall.plans import estimates, sql, validation
from tallyhall.plans.inputs import read_valid_votes
from tallyhall.sources.dataset import Dataset
from tests.builders import make_vote, votes
from tests.comparing import assert_rows_equal, open_in_duckdb, rows_of


@pytest.fixture(params=["medium_dataset", "odd_dataset"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(dataset):
    return (
        lambda query: open_in_duckdb(dataset)
        .sql(sql.with_shared_ctes(query))
        .fetchall()
    )


def assert_within_poisson_tolerance(count, expected):
    assert abs(count - expected) <= 3 + 5 * math.sqrt(expected)


def test_assignment_follows_profile_weights(spark, dataset, exact):
    rows = estimates.stratified_assignment(spark, dataset).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        exact("SELECT vote_id, department_code FROM votes")
    )
    block_by_candidate = dict(
        exact("SELECT candidate_id, political_block FROM last_candidates")
    )
    assigned_counts = Counter(row[2:] for row in rows)
    for profile, size in Counter(row.profile for row in rows).items():
        for block, percent in zip(
            sampling.WEIGHTED_BLOCKS, sampling.PROFILE_WEIGHTS[profile]
        ):
            pool = [
                candidate_id
                for candidate_id in block_by_candidate
                if block_by_candidate[candidate_id] == block
            ] or block_by_candidate
            for candidate_id in pool:
                assert_within_poisson_tolerance(
                    assigned_counts.pop((profile, block, candidate_id), 0),
                    size * percent / 100 / len(pool),
                )
    assert not assigned_counts


def test_assignment_ignores_original_candidate_and_handles_empty_candidate_list(
    spark, candidates
):
    def get_assignments(candidates_df, **overrides):
        votes_df = votes(
            spark,
            *(
                make_vote(department_code=code, **overrides)
                for code in ("75", "13", "6", None)
            ),
        )
        assigned_df = sampling.assign_candidates(votes_df, candidates_df, seed=1)
        return rows_of(assigned_df, "department_code", "profile", "assigned_id")

    assert get_assignments(candidates) == get_assignments(
        candidates, candidate_id="C02", candidate_block="droite"
    )
    profiles = [("13", "south"), ("6", "default"), ("75", "urban"), (None, "default")]
    assert set(get_assignments(candidates.limit(0))) == {
        (*pair, None) for pair in profiles
    }


def test_every_injected_defect_fails_its_validation_rule(spark, dataset, exact):
    rows = validation.inject_defects(spark, dataset).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        exact("SELECT vote_id, candidate_id FROM valid_votes")
    )
    for vote_id, candidate_id, defect, *actual in rows:
        expected = {
            "signature": [vote_id, candidate_id, False, "INVALID_SIGNATURE"],
            "candidate": [vote_id, "C99", True, "UNKNOWN_CANDIDATE"],
            "id": ["", candidate_id, True, "MISSING_VOTE_ID"],
            "none": [vote_id, candidate_id, True, None],
        }
        assert actual == expected[defect]
    for defect, rate in (("signature", 0.03), ("candidate", 0.03), ("id", 0.02)):
        assert_within_poisson_tolerance(
            sum(row.defect == defect for row in rows), rate * len(rows)
        )


def test_quick_count_samples_ten_percent_of_votes_per_candidate(spark, dataset, exact):
    query = """
        SELECT candidate_id, count(vote_id) FROM last_candidates LEFT JOIN valid_votes USING (candidate_id)
    """
    exact_counts = dict(exact(f"{query} GROUP BY ALL"))
    rows = estimates.quick_count(spark, dataset).collect()
    sample_size = sum(row.sample_votes for row in rows)
    assert sorted(row.candidate_id for row in rows) == sorted(exact_counts)
    for candidate_id, sample_votes, share, margin in rows:
        assert_within_poisson_tolerance(sample_votes, exact_counts[candidate_id] / 10)
        assert share == pytest.approx(sample_votes / sample_size)
        assert margin == pytest.approx(
            1.96 * math.sqrt(share * (1 - share) / sample_size)
        )


def test_audit_sample_is_uniform_within_each_department(spark, dataset, exact):
    query = "SELECT department_code, list(DISTINCT vote_id ORDER BY vote_id) FROM valid_votes"
    pools = dict(exact(f"{query} WHERE department_code <> '' GROUP BY ALL"))
    rows = estimates.audit_sample(spark, dataset).collect()
    for department, pool in pools.items():
        sample, sample_size = [
            row for row in rows if row.department_code == department
        ], min(25, len(pool))
        assert sorted(row.pick_no for row in sample) == list(range(1, sample_size + 1))
        assert len({row.vote_id for row in sample}) == sample_size
        assert {row[3:] for row in sample} == {(len(pool), len(pool) / sample_size)}
    positions = [
        (pools[row.department_code].index(row.vote_id) + 0.5) / row.pool_size
        for row in rows
    ]
    assert abs(sum(positions) / len(rows) - 0.5) <= 1.5 / math.sqrt(len(rows))


@pytest.mark.parametrize(
    "draw",
    [
        sampling.assign_candidates,
        sampling.quick_count,
        lambda valid_df, candidates_df, seed: sampling.inject_defects(valid_df, seed),
        lambda valid_df, candidates_df, seed: sampling.audit_sample(valid_df, seed),
    ],
)
def test_sampling_depends_on_seed_not_row_order(spark, small_dataset, draw):
    data = Dataset(spark, small_dataset)
    valid_df = read_valid_votes(data)
    candidates_df = data["candidates"]
    baseline_rows = rows_of(draw(valid_df, candidates_df, 42))
    assert baseline_rows == rows_of(
        draw(valid_df.repartition(5, "voter_hash"), candidates_df, 42)
    )
    assert baseline_rows != rows_of(draw(valid_df, candidates_df, 43))


def test_approx_distinct_voters_is_within_five_percent(spark, dataset, exact):
    expected = exact("""
        SELECT ['department_hour', 'department', NULL, 'nation'][grouping(department_code, hour) + 1],
            department_code, hour, count(*), count(DISTINCT voter_hash)
        FROM (SELECT *, epoch_ms(date_trunc('hour', cast_at)) AS hour FROM valid_votes WHERE voter_hash <> '')
        GROUP BY ROLLUP (department_code, hour)
    """)
    estimates_df = estimates.approx_distinct_voters(spark, dataset)
    estimates_df = estimates_df.selectExpr(
        "level_name", "department_code", "unix_millis(hour_start)", "votes", "voters"
    )
    estimated = {row[:3]: row[3:] for row in estimates_df.collect()}
    assert len(estimated) == len(expected)
    for *group_key, vote_count, voter_count in expected:
        assert estimated[tuple(group_key)] == (
            vote_count,
            pytest.approx(voter_count, rel=0.05, abs=2),
        )


def test_lag_quantiles_are_within_rank_error_bound(spark, dataset, exact):
    lags_query = "SELECT channel, (epoch_us(received_at) - epoch_us(cast_at)) / 1e6 AS lag FROM classified_votes"
    per_channel_query = f"SELECT channel, list(lag ORDER BY lag) FROM ({lags_query}) WHERE lag IS NOT NULL GROUP BY ALL"
    lags_by_channel = dict(exact(per_channel_query))
    for channel, size, *quantiles, max_lag in estimates.approx_ingestion_lag(
        spark, dataset
    ).collect():
        sorted_lags = lags_by_channel.pop(channel)
        assert (size, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for rank, value in zip((0.5, 0.95, 0.99), quantiles):
            assert bisect_left(sorted_lags, value) / size < rank + 0.002
            assert bisect_right(sorted_lags, value) / size >= rank - 0.002
    assert not lags_by_channel


def test_heavy_hitters_include_all_frequent_stations_and_no_rare_ones(
    spark, dataset, exact
):
    from_clause = "FROM votes WHERE city_code <> '' AND polling_station_id <> ''"
    exact_counts = dict(
        exact(
            f"SELECT (city_code, polling_station_id), count(*) {from_clause} GROUP BY ALL"
        )
    )
    total_votes = sum(exact_counts.values())
    heavy_hitters = {
        row[:2]: row[2:]
        for row in estimates.approx_busiest_stations(spark, dataset).collect()
    }
    assert {
        station
        for station, count in exact_counts.items()
        if count >= 0.002 * total_votes
    } <= set(heavy_hitters)
    for station, metrics in heavy_hitters.items():
        assert exact_counts[station] >= 0.001 * total_votes
        assert metrics == (
            pytest.approx(exact_counts[station], abs=0.001 * total_votes),
            total_votes,
        )


def test_finds_heavy_hitter_when_station_count_exceeds_sketch_capacity(spark):
    votes_df = spark.range(200_000, numPartitions=4).selectExpr(
        "IF(id % 400 = 0, 'é:1', string(id)) AS city_code",
        "':PS' AS polling_station_id",
    )
    ((*station, estimate, total_votes),) = sketches.find_heavy_hitter_stations(
        votes_df
    ).collect()
    assert (station, total_votes) == (["é:1", ":PS"], 200_000) and abs(
        estimate - 500
    ) <= 200
    assert_rows_equal(sketches.find_heavy_hitter_stations(votes_df.limit(0)), [])
