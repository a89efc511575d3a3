"""Test the streaming tables over multiple runs to verify that their state survives restarts."""

import pytest

from tallyhall.core.tables import BatchFolder, KeyedTable
from tallyhall.functions.times import parse_instant
from tallyhall.operators.counts import BY_CITY_MINUTE
from tallyhall.operators.validation import (
    classify_votes,
    route_messages,
    parse_routed_messages,
)
from tallyhall.plans import sql
from tallyhall.plans.counting import stream_counts_with_lateness_limit
from tallyhall.plans.monitoring import stream_repeat_voter_alerts
from tallyhall.schemas import VALID_TOPIC
from tallyhall.sources.logs import ARRIVAL_ORDER
from tallyhall.sources.replay import Replay
from tallyhall.streaming import dedup, event_time, portions, rankings, watchers
from tallyhall.streaming.retries import RetryTracker, get_covering_time_ranges
from tallyhall.streaming.runtime import await_queries
from tests.builders import (
    CANDIDATES,
    NOON_MILLIS,
    VoteStreamSource,
    timestamp_at,
    iso_timestamp_at,
    message,
    messages,
    make_vote,
    write_dataset,
)
from tests.comparing import assert_rows_equal, open_in_duckdb, rows_of
from tests.failures import fails_after, fails_instead, wait_for_failure


@pytest.fixture
def feed(spark, folder):
    return VoteStreamSource(spark, folder)


@pytest.fixture
def table(spark, folder):
    return lambda layout: KeyedTable(spark, f"{folder}/table", layout)


@pytest.fixture
def valid_messages(log, candidates):
    return parse_routed_messages(
        route_messages(log("raw").stream(), candidates), VALID_TOPIC
    )


def test_vote_two_days_late_updates_its_event_time_window(
    spark, log, valid_messages, table, run
):
    counts = table(event_time.EVENT_TIME_COUNTS_LAYOUT)
    for msg in (
        message(0, make_vote(event_time="n/a")),
        message(1, make_vote(), msg_time=timestamp_at(2 * 86400)),
    ):
        log("raw").append(messages(spark, msg))
        await_queries(event_time.start_event_time_counts(valid_messages, counts, run))
    assert_rows_equal(counts.read(), [("01001", "C01", NOON_MILLIS, 2, 1, 1)])


def test_watermark_evicts_closed_window_state_and_counts_dropped_votes(
    feed, table, run
):
    counts = table(BY_CITY_MINUTE.layout)
    timestamped_df = feed.stream.withColumn("cast", parse_instant("event_time"))
    feed.send(
        make_vote(event_time=iso_timestamp_at(0)),
        make_vote(event_time=iso_timestamp_at(7200)),
    )
    query = event_time.start_watermarked_counts(
        timestamped_df, "cast", "1 hour", counts, run
    )
    await_queries(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1

    feed.send(
        *[make_vote(event_time=iso_timestamp_at(1))] * 3,
        make_vote(event_time=iso_timestamp_at(3601)),
    )
    assert (
        event_time.run_watermarked_counts(timestamped_df, "cast", "1 hour", counts, run)
        == 3
    )
    expected = [(NOON_MILLIS + hours * 3_600_000, 1) for hours in range(3)]
    assert rows_of(counts.read(), "window_start", "votes_in_minute") == expected


@pytest.mark.parametrize("dataset", ["medium_dataset", "odd_dataset"])
def test_replay_drops_only_late_votes(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    bounds_sql = sql.with_shared_ctes("""
        SELECT (city_code, candidate_id, epoch_ms(date_trunc('minute', cast_at))),
            count(*) FILTER (cast_at > latest - INTERVAL 1 HOUR), count(*)
        FROM (
            SELECT *, max(cast_at) OVER (ORDER BY received_at) AS latest
            FROM valid_votes WHERE cast_at IS NOT NULL AND received_at IS NOT NULL)
        GROUP BY 1
    """)
    stored_counts = {
        row[:3]: row[3]
        for row in rows_of(stream_counts_with_lateness_limit(spark, dataset_dir))
    }
    dropped_count = 0
    for key, on_time_count, total_count in (
        open_in_duckdb(dataset_dir).sql(bounds_sql).fetchall()
    ):
        actual_count = stored_counts.pop(key, 0)
        assert on_time_count <= actual_count <= total_count
        dropped_count += total_count - actual_count
    assert dropped_count and not stored_counts


def test_deduplication_keeps_first_vote_per_id_across_a_crash(
    spark, log, valid_messages, folder, run
):
    output = BatchFolder(spark, f"{folder}/first_copies")
    first_batch = [
        message(0, make_vote(signature_ok=False)),
        message(1, make_vote(), msg_time=timestamp_at(9)),
        message(2, make_vote()),
    ]
    log("raw").append(messages(spark, *first_batch))
    with fails_instead(BatchFolder, "append"):
        wait_for_failure(dedup.start_deduplication(valid_messages, output, run))
    await_queries(dedup.start_deduplication(valid_messages, output, run))

    log("raw").append(
        messages(
            spark,
            message(3, make_vote(), msg_time=timestamp_at(-9)),
            message(4, make_vote(vote_id=7)),
        )
    )
    await_queries(dedup.start_deduplication(valid_messages, output, run))
    assert rows_of(output.read(dedup.DEDUPLICATED_SCHEMA), "msg_offset", "vote_id") == [
        (2, "v1"),
        (4, "7"),
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_deduplication_is_independent_of_batch_count(
    spark, candidates, folder, run, batches
):
    messages_df = messages(
        spark,
        *(
            message(n, make_vote(vote_id=f"v{n % 13}"), msg_time=timestamp_at(-n))
            for n in range(40)
        ),
    )
    valid_df = parse_routed_messages(
        route_messages(messages_df, candidates), VALID_TOPIC
    )
    output = BatchFolder(spark, f"{folder}/out")
    for stream in Replay(valid_df, ARRIVAL_ORDER, f"{folder}/replay", batches):
        await_queries(dedup.start_deduplication(stream, output, run))
    assert len(output.batches()) == batches
    assert_rows_equal(
        output.read(dedup.DEDUPLICATED_SCHEMA).select("msg_offset"), zip(range(27, 40))
    )


def test_outlier_timestamp_gets_a_separate_time_range(spark):
    times_df = spark.range(1000, 2000).union(spark.range(-(10**9), -(10**9) + 1))
    assert get_covering_time_ranges(times_df, "id", 10) == [
        (-(10**9), -(10**9)),
        (1000, 1999),
    ]
    sparse_ranges = get_covering_time_ranges(spark.range(0, 100_000, 100), "id", 10)
    assert len(sparse_ranges) == 32 and all(
        any(a <= time <= b for a, b in sparse_ranges) for time in range(0, 100_000, 100)
    )


def test_commune_enters_top_n_with_its_cumulative_count(spark, feed, folder, run):
    output = BatchFolder(spark, f"{folder}/boards")
    for cities, leader in (("AAB", ("A", 2)), ("B", ("A", 2)), ("B", ("B", 3))):
        feed.send(*(make_vote(city_code=city) for city in cities))
        await_queries(
            rankings.start_top_n_rankings(feed.stream, output, run, top_communes=1)
        )
        assert rows_of(output.read(rankings.RANKING_SCHEMA))[1:] == [
            ("communes", 1, *leader)
        ]
    assert rows_of(output.read(rankings.RANKING_SCHEMA))[0] == (
        "candidates",
        1,
        "C01",
        5,
    )


def test_rejection_alert_requires_minimum_votes_and_clears_when_rate_drops(
    feed, candidates, table, run
):
    rates = table(watchers.REJECTION_RATES)
    classified_df = classify_votes(feed.stream, candidates)
    for batch, expected_alert in (
        ([make_vote(vote_id="")] * 4, False),
        ([make_vote()] * 16, True),
        ([make_vote()] * 5, False),
    ):
        feed.send(*batch)
        await_queries(watchers.start_rejection_alerts(classified_df, rates, run))
        assert rows_of(rates.read(), "window_start", "alert") == [
            (timestamp_at(s), expected_alert) for s in (-600, -300, 0)
        ]


def test_late_vote_merges_two_sessions(feed, table, run):
    activity = table(watchers.STATION_ACTIVITY)

    def send_and_read_sessions(*seconds):
        feed.send(
            *(make_vote(ingestion_ts=iso_timestamp_at(second)) for second in seconds)
        )
        await_queries(watchers.start_station_activity(feed.stream, activity, run))
        return rows_of(
            watchers.build_station_sessions(activity.read()),
            "first_seen",
            "last_seen",
            "votes",
        )

    isolated_session = (timestamp_at(5400.000001), timestamp_at(5400.000001), 1)
    assert send_and_read_sessions(0, 3600, 5400.000001) == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(3600), timestamp_at(3600), 1),
        isolated_session,
    ]
    assert send_and_read_sessions(1800) == [
        (timestamp_at(0), timestamp_at(3600), 3),
        isolated_session,
    ]


def test_repeat_voter_is_flagged_from_second_distinct_vote_id(
    spark, folder, feed, table, run
):
    sightings = BatchFolder(spark, f"{folder}/sightings")
    alerts = table(watchers.REPEAT_VOTERS)

    def send_and_read_alerts(*rows):
        feed.send(*rows)
        await_queries(
            watchers.start_voter_sightings(
                feed.stream, sightings, run.part("sightings")
            )
        )
        await_queries(
            watchers.start_repeat_voter_alerts(sightings, alerts, run.part("alerts"))
        )
        return rows_of(alerts.read())

    assert send_and_read_alerts(make_vote(), make_vote(city_code="2B031")) == []
    assert send_and_read_alerts(
        make_vote(vote_id="v2", city_code="", event_time="n/a")
    ) == [("vh_a", 2, 2, timestamp_at(0), timestamp_at(0))]
    assert send_and_read_alerts(make_vote(event_time=iso_timestamp_at(-86400))) == [
        ("vh_a", 2, 2, timestamp_at(-86400), timestamp_at(0))
    ]


def test_large_file_updates_voter_state_in_small_batches(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(portions, "ROWS_PER_FILE", 200)
    monkeypatch.setattr(portions, "BYTES_PER_TASK", 4 << 10)
    num_voters = 1000
    # Synthetic data: each voter submits two vote IDs in two cities, then resends the first.
    vote_rows = [
        make_vote(
            voter_hash=f"vh_{n}",
            vote_id=f"v{n}-{attempt % 2}",
            city_code=f"c{attempt % 2}",
            event_time=iso_timestamp_at(n - attempt),
        )
        for attempt in range(3)
        for n in range(num_voters)
    ]
    dataset_dir = write_dataset(
        tmp_path, {"votes": vote_rows, "candidates": CANDIDATES}
    )
    alerts_df = stream_repeat_voter_alerts(spark, dataset_dir, f"{folder}/work")
    assert_rows_equal(
        alerts_df,
        [
            (f"vh_{n}", 2, 2, timestamp_at(n - 2), timestamp_at(n))
            for n in range(num_voters)
        ],
    )

    def get_max_keys_per_batch(output_name):
        output_df = spark.read.parquet(f"{folder}/work/{output_name}")
        return max(
            key_count for _, key_count in output_df.groupBy("batch").count().collect()
        )

    assert get_max_keys_per_batch("sightings") <= 2 * num_voters
    assert get_max_keys_per_batch("repeat_voters") < num_voters


def test_staging_writes_each_row_exactly_once_across_a_crash(spark, feed, folder, run):
    staging = BatchFolder(spark, f"{folder}/portions")
    output = BatchFolder(spark, f"{folder}/output")
    ids_df = feed.stream.select("vote_id")
    stream = portions.stream_staged_rows(staging, ids_df.schema)
    feed.send(make_vote(), make_vote(), make_vote(vote_id=None))
    with fails_after(BatchFolder, "commit"):
        wait_for_failure(portions.start_staging(ids_df, staging, run.part("portions")))
    feed.send(make_vote(vote_id="v2"))
    await_queries(portions.start_staging(ids_df, staging, run.part("portions")))
    await_queries(run.part("output").start(stream, output.append))
    assert_rows_equal(output.read(ids_df.schema), [("v1",), ("v1",), (None,), ("v2",)])


def test_rejected_votes_match_accepted_retries_in_any_arrival_order(
    spark, feed, candidates, folder, run
):
    tracker = RetryTracker(spark, f"{folder}/retries")

    def send_and_read_matches(rejected=(), valid=()):
        rejected_votes = [
            make_vote(ingestion_ts=iso_timestamp_at(second), vote_id="")
            for second in rejected
        ]
        feed.send(
            *rejected_votes,
            *(make_vote(ingestion_ts=iso_timestamp_at(second)) for second in valid),
        )
        await_queries(tracker.start(classify_votes(feed.stream, candidates), run))
        return rows_of(tracker.read(), "rejected_at", "accepted_at")

    assert send_and_read_matches(rejected=[0, 0], valid=[-1, 900.000001]) == [
        (timestamp_at(0), None)
    ]
    assert send_and_read_matches(valid=[900]) == [(timestamp_at(0), timestamp_at(900))]
    assert send_and_read_matches(rejected=[-901, -902]) == [
        (timestamp_at(-902), None),
        (timestamp_at(-901), timestamp_at(-1)),
        (timestamp_at(0), timestamp_at(900)),
    ]
    assert send_and_read_matches(valid=[0])[-1] == (timestamp_at(0), timestamp_at(0))
