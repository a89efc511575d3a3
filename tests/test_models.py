"""Test that the models beat their baselines on held-out votes, without data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhall.models.block_weights import learn_block_weights
from tallyhall.models.evaluation import is_held_out
from tallyhall.models.forecast import forecast_volume
from tallyhall.models.profiles import learn_profiles
from tallyhall.models.projection import project_winners
from tallyhall.models.signature_risk import SignatureRiskModel
from tallyhall.plans import estimates, settings, sql
from tallyhall.plans.inputs import read_valid_votes
from tallyhall.sources.dataset import Dataset
from tests.builders import iso_timestamp_at, make_vote, votes
from tests.comparing import open_in_duckdb, rows_of

MODELS = (
    estimates.commune_profile_clusters,
    estimates.territory_block_weights,
    estimates.signature_risk_model,
    estimates.vote_volume_forecast,
    estimates.department_winner_projection,
)


@pytest.fixture
def data(spark, medium_dataset):
    return Dataset(spark, medium_dataset)


@pytest.fixture
def exact(medium_dataset):
    return (
        lambda query: open_in_duckdb(medium_dataset)
        .sql(sql.with_shared_ctes(query))
        .fetchall()
    )


def read_quality_metrics(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def assert_sums_to_one(group_probabilities):
    sums = defaultdict(float)
    for group, probability in group_probabilities:
        assert 0 <= probability <= 1
        sums[group] += probability
    assert list(sums.values()) == pytest.approx([1] * len(sums))


def test_signature_risk_ranks_held_out_failures(spark, data, folder):
    rows = estimates.signature_risk_model(spark, data.folder, folder).collect()
    assert len(rows) == data["votes"].count() and all(0 < row.risk < 1 for row in rows)
    risk, failed = map(
        np.array, zip(*((row.risk, row.failed) for row in rows if row.held_out))
    )
    train_failure_rate = np.mean([row.failed for row in rows if not row.held_out])

    auc = np.mean(np.sign(risk[failed][:, None] - risk[~failed]) + 1) / 2
    loss, baseline_loss = (
        -np.mean(np.log(np.where(failed, p, 1 - p))) for p in (risk, train_failure_rate)
    )
    assert len(risk) >= 2000 and auc >= 0.62 and loss < baseline_loss
    metrics = read_quality_metrics(spark, folder)
    assert (metrics.roc_auc, metrics.log_loss) == pytest.approx((auc, loss), rel=1e-3)

    train_df = data["votes"].filter(~is_held_out()).repartition(5)
    rescored_df = SignatureRiskModel.train(train_df, f"{folder}/again").score(
        data["votes"]
    )
    assert sorted(row.risk for row in rescored_df.collect()) == sorted(
        row.risk for row in rows
    )


def test_saved_risk_model_scores_votes_with_known_and_unseen_features(spark, folder):
    failed_votes = [make_vote(polling_station_id="PS_002", signature_ok=None)] * 30
    SignatureRiskModel.train(votes(spark, *failed_votes, *[make_vote()] * 300), folder)
    new_votes_df = votes(
        spark,
        make_vote(vote_id="1 sound"),
        {"vote_id": "2 unseen"},
        {**failed_votes[0], "vote_id": "3 faulty"},
    )
    scored_df = SignatureRiskModel.load(spark, folder).score(new_votes_df)
    valid_risk, unseen_risk, failed_risk = (
        risk for _, risk in rows_of(scored_df, "vote_id", "risk")
    )
    assert (
        0 < valid_risk < unseen_risk < failed_risk < 1
        and unseen_risk == pytest.approx(30 / 330, rel=0.05)
    )


def test_block_weights_beat_national_share_baseline(spark, data, exact, folder):
    weights_df = estimates.territory_block_weights(spark, data.folder, folder)
    weights = {row[:2]: row for row in weights_df.collect()}
    samples = exact("""
        SELECT city_code, block, coalesce(right(voter_hash, 1) IN ('0', '1', '2', '3'), false)
        FROM valid_votes WHERE city_code <> ''
    """)
    train_counts = Counter(
        (city, block) for city, block, held_out in samples if not held_out
    )
    assert len(weights) == len({row[0] for row in samples}) * len(
        {row[1] for row in samples}
    )
    assert all(
        row.train_votes == train_counts[key] and row.probability > 0
        for key, row in weights.items()
    )
    assert_sums_to_one((row.city_code, row.probability) for row in weights.values())

    national_counts = Counter(block for _, block, held_out in samples if not held_out)
    test_samples = [(city, block) for city, block, held_out in samples if held_out]
    loss = -np.mean([math.log(weights[key].probability) for key in test_samples])
    baseline_loss = -np.mean(
        [
            math.log(national_counts[block] / national_counts.total())
            for _, block in test_samples
        ]
    )
    assert len(test_samples) >= 2000 and loss <= 0.98 * baseline_loss
    metrics = read_quality_metrics(spark, folder)
    assert (metrics.log_loss, metrics.national_log_loss) == pytest.approx(
        (loss, baseline_loss), rel=1e-3
    )

    masked_label = F.when(is_held_out(), "C01").otherwise(F.col("candidate_id"))
    relabelled_df = read_valid_votes(data).withColumn("candidate_id", masked_label)
    retrained = learn_block_weights(
        relabelled_df.repartition(5), data["candidates"], data["communes"]
    )
    assert rows_of(retrained.weights) == rows_of(weights_df)


def k_means_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 3, replace=False)
    ]
    for _ in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(3)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_profile_cost_is_close_to_best_of_ten_k_means_runs(spark, data, exact, folder):
    profiles_df = estimates.commune_profile_clusters(spark, data.folder, folder)
    cities, sizes, profiles, distances = zip(*rows_of(profiles_df))
    vote_counts = Counter(
        exact("SELECT city_code, block FROM valid_votes WHERE city_code <> ''")
    )
    totals = Counter(city for city, _ in vote_counts.elements())
    blocks = sorted({block for _, block in vote_counts})
    assert dict(zip(cities, sizes)) == {
        city: size for city, size in totals.items() if size >= 10
    }

    points = np.array(
        [
            [vote_counts[city, block] / totals[city] for block in blocks]
            for city in cities
        ]
    )
    centroids = np.array(
        [points[np.equal(profiles, profile)].mean(axis=0) for profile in range(3)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[range(len(points)), profiles])
    assert np.mean(centroid_distances.argmin(axis=1) == profiles) >= 0.95
    assert np.square(distances).sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(10)
    )

    saved_weights = rows_of(
        spark.read.parquet(f"{folder}/profile_weights"), "profile", "block", "weight"
    )
    assert [weight for *_, weight in saved_weights] == pytest.approx(centroids.ravel())
    retrained = learn_profiles(
        read_valid_votes(data).repartition(5), data["candidates"], settings.SEED
    )
    assert rows_of(retrained.communes) == rows_of(profiles_df)


def test_three_distinct_vote_distributions_yield_three_profiles(spark, candidates):
    candidate_by_city = {
        **{f"same{i}": "C01" for i in range(30)},
        "b": "C02",
        "c": "C03",
    }
    vote_rows = [
        make_vote(city_code=city, candidate_id=candidate)
        for city, candidate in candidate_by_city.items()
    ] * 10
    profiles_df = learn_profiles(votes(spark, *vote_rows), candidates, seed=1).communes
    assert set(rows_of(profiles_df, "profile", "distance")) == {
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    }


def test_forecast_beats_persistence_baseline_without_lookahead(
    spark, data, exact, folder
):
    rows = rows_of(estimates.vote_volume_forecast(spark, data.folder, folder))
    from_clause = "FROM valid_votes WHERE region_code <> '' AND cast_at IS NOT NULL"
    vote_counts = Counter(
        exact(
            f"SELECT region_code, epoch_us(cast_at) // 900_000_000 * 900 {from_clause}"
        )
    )
    assert len(rows) == 16 * len({region for region, _ in vote_counts})
    for region, start, actual, predicted in rows:
        assert actual == vote_counts[region, start.timestamp()] and predicted >= 0

    rmse = math.sqrt(
        np.mean([(actual - predicted) ** 2 for *_, actual, predicted in rows])
    )
    baseline_rmse = math.sqrt(
        np.mean(
            [
                (row[2] - vote_counts[row[0], row[1].timestamp() - 900]) ** 2
                for row in rows
            ]
        )
    )
    assert rmse < baseline_rmse and read_quality_metrics(spark, folder)[
        :2
    ] == pytest.approx((rmse, baseline_rmse))

    truncated_df = read_valid_votes(data).filter(
        "try_to_timestamp(event_time) < TIMESTAMP '2026-05-10 17:00:00Z'"
    )
    truncated_rows = rows_of(
        forecast_volume(
            truncated_df.repartition(5), settings.FORECAST_TIME, 16
        ).forecasts
    )
    for full_row, truncated_row in zip(rows, truncated_rows, strict=True):
        assert (full_row[3] == truncated_row[3]) == (
            (full_row[1].hour, full_row[1].minute) <= (17, 0)
        )


def test_forecast_trains_on_votes_of_any_age(spark):
    def run_forecast(*days_back):
        vote_rows = [
            make_vote(event_time=iso_timestamp_at(900 * n - 86400 * day))
            for day in days_back
            for n in range(16)
            for _ in range(n)
        ]
        return rows_of(
            forecast_volume(
                votes(spark, *vote_rows), settings.FORECAST_TIME, 1
            ).forecasts,
            "forecast",
        )

    assert run_forecast(0) != run_forecast(0, 1) == run_forecast(0, 4000)


def test_projection_beats_early_leader_baseline_using_only_early_votes(
    spark, data, exact
):
    projection_df = estimates.department_winner_projection(spark, data.folder)
    rows = projection_df.collect()
    base_query = (
        "SELECT department_code, block FROM valid_votes WHERE department_code <> ''"
    )
    final_counts = Counter(exact(base_query))
    early_counts = Counter(
        exact(f"{base_query} AND cast_at < TIMESTAMP '2026-05-10 12:00:00'")
    )

    def get_leading_blocks(vote_counts):
        return dict(
            sorted(
                vote_counts, key=lambda pair: (-vote_counts[pair], pair), reverse=True
            )
        )

    winners = get_leading_blocks(final_counts)
    early_leaders = get_leading_blocks(early_counts)
    assert len(rows) == len(early_leaders) * len({block for _, block in early_counts})
    assert all(
        row[2:4] == (early_counts[row[:2]], winners[row.department_code] == row.block)
        for row in rows
    )
    assert_sums_to_one((row.department_code, row.win_probability) for row in rows)
    baseline_errors = sum(
        winners[department] != block for department, block in early_leaders.items()
    )
    assert (
        sum((row.win_probability - row.final_leader) ** 2 for row in rows)
        < 2 * baseline_errors
    )

    early_votes_df = read_valid_votes(data).filter(
        "try_to_timestamp(event_time) < TIMESTAMP '2026-05-10 12:00:00Z'"
    )
    early_projection_df = project_winners(
        early_votes_df.repartition(5), data["candidates"], settings.PROJECTION_TIME
    )
    assert rows_of(early_projection_df.drop("final_leader")) == rows_of(
        projection_df.drop("final_leader")
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_and_empty_datasets(
    spark, odd_dataset, empty_dataset, model
):
    rows = model(spark, odd_dataset).collect()
    assert rows and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
    assert model(spark, empty_dataset).isEmpty()
