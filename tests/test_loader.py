from pathlib import Path

import pytest

from tallyhall.core.tables import BatchFolder
from tallyhall.operators import updates
from tallyhall.operators.counts import BY_CITY_MINUTE, BY_DEPARTMENT_BLOCK
from tallyhall.plans.serving import (
    compact_changelog,
    upsert_city_tables,
    upsert_department_block,
)
from tallyhall.schemas import MESSAGE
from tallyhall.sources.logs import ARRIVAL_ORDER
from tallyhall.sources.replay import Replay
from tallyhall.sources.serving import ServingStore
from tallyhall.streaming.follow import tail_replay, tail_updates
from tallyhall.streaming.loader import start_loader
from tallyhall.streaming.runtime import Run, await_queries
from tests.builders import NOON_MILLIS, make_df, message, messages
from tests.comparing import assert_rows_equal, rows_of
from tests.failures import fails_instead, wait_for_failure


def make_city_update(offset, vote_count, **overrides):
    value = {
        "CITY_CODE_V": "01001",
        "CANDIDATE_ID_V": "C01",
        "WINDOW_START": 60000,
        "VOTES_IN_MINUTE": vote_count,
    }
    return message(offset, value, **{"topic": BY_CITY_MINUTE.topic, **overrides})


def make_department_update(offset, **fields):
    return message(offset, fields, topic=BY_DEPARTMENT_BLOCK.topic)


def assert_city_count(store, expected_count):
    assert_rows_equal(
        store.read().city_minute, [("01001", "60000", "C01", expected_count)]
    )
    assert_rows_equal(
        store.read().candidate_city, [("C01", "01001", "60000", expected_count)]
    )


def test_decoding_uses_aliases_defaults_and_message_keys(spark):
    city_topic = BY_CITY_MINUTE.topic
    messages_df = messages(
        spark,
        make_department_update(
            0, DEPARTMENT_CODE_V="", department_code="07", TOTAL_VOTES=0, total_votes=4
        ),
        make_department_update(1, BLOCK_V="centre"),
        message(2, {}, topic=city_topic, msg_key=b'\xe2"00042"\xf0C03\x00\x9e'),
        message(3, {"city_code": "2A004"}, topic=city_topic, msg_key=b"00042|C03"),
        message(4, {}, topic=city_topic, msg_key=b"2A004|C03"),
    )
    decoded_df = updates.decode_updates(messages_df)
    assert rows_of(
        decoded_df, "msg_offset", "area_code", "choice", "votes_count", "outcome"
    ) == [
        (0, "07", "autre", 4, "stored"),
        (1, None, "centre", 0, "missing_key"),
        (2, "00042", "C03", 0, "stored"),
        (3, "2A004", "C03", 0, "stored"),
        (4, None, "C03", 0, "missing_key"),
    ]


def test_key_recovery_searches_entire_message_key_unless_disabled(spark):
    key = b'{"CITY_CODE":"41007","WINDOW_START":1778414400000,"CANDIDATE_ID":"C01"}'
    messages_df = messages(
        spark,
        message(0, {"VOTES_IN_MINUTE": 3}, topic=BY_CITY_MINUTE.topic, msg_key=key),
    )
    assert rows_of(
        updates.decode_updates(messages_df), "area_code", "choice", "outcome"
    ) == [("41007", "C01", "stored")]
    assert rows_of(
        updates.decode_updates(messages_df, recover_keys=False), "outcome"
    ) == [("missing_key",)]


@pytest.mark.parametrize("span", [1, 3, 1000])
def test_count_decreases_are_detected_across_span_boundaries(spark, span):
    messages_df = messages(
        spark,
        *(
            make_city_update(*update)
            for update in enumerate([5, 7, "junk", 4, 4, 7, 9, 2, 8])
        ),
    )
    decreases_df = updates.find_count_decreases(
        updates.filter_valid_updates(updates.decode_updates(messages_df)), span
    )
    assert rows_of(decreases_df, "msg_offset", "previous_count", "restored") == [
        (3, 7, True),
        (7, 9, False),
    ]


def test_published_counts_round_trip_without_parsing_window_start_as_city_code(spark):
    rows = [
        (city, "C01", NOON_MILLIS, NOON_MILLIS + 60_000, 3)
        for city in ("2B031", "", None)
    ]
    messages_df = BY_CITY_MINUTE.to_messages(
        make_df(spark, BY_CITY_MINUTE.layout.schema, rows)
    )
    changelog_df = messages_df.selectExpr("*", "0 AS partition_no", "0 AS msg_offset")
    loaded_df = updates.filter_valid_updates(updates.decode_updates(changelog_df))
    assert rows_of(loaded_df, "area_code", "minute_bucket", "votes_count") == [
        ("2B031", str(NOON_MILLIS), 3)
    ]


def test_loader_keeps_highest_offset_regardless_of_arrival_order(
    spark, folder, log, run
):
    changelog = log("changelog")
    store = ServingStore(spark, f"{folder}/serving")

    def append_and_load(*rows):
        changelog.append(messages(spark, *rows))
        return await_queries(start_loader(changelog.stream(), store, run))

    initial_metrics = append_and_load(
        make_city_update(1, 5),
        make_city_update(3, 3),
        make_department_update(0, DEPARTMENT_CODE="01"),
    )
    assert initial_metrics == {"updates": 3, "skipped": 0, "writes": 5}
    late_metrics = append_and_load(
        make_city_update(2, 9),
        make_city_update(4, "junk"),
        make_city_update(5, 1, msg_value=None),
    )
    assert late_metrics == {"updates": 3, "skipped": 2, "writes": 2}
    assert_city_count(store, 3)

    await_queries(start_loader(changelog.stream(), store, run.part("replay")))
    assert_city_count(store, 3)
    assert_rows_equal(store.read().department_block, [("01", "autre", 0)])


def test_restart_completes_partially_written_batch(spark, folder, log, run):
    changelog = log("changelog")
    store = ServingStore(spark, f"{folder}/serving")
    changelog.append(messages(spark, make_city_update(1, 5)))
    with fails_instead(store.tables.candidate_city, "upsert"):
        wait_for_failure(start_loader(changelog.stream(), store, run))
    assert (store.read().city_minute.count(), store.read().candidate_city.count()) == (
        1,
        0,
    )

    await_queries(start_loader(changelog.stream(), store, run))
    assert_city_count(store, 5)


@pytest.mark.parametrize("merge", [upsert_city_tables, upsert_department_block])
def test_upsert_is_idempotent(spark, odd_dataset, folder, merge):
    assert rows_of(merge(spark, odd_dataset, folder)) == rows_of(
        merge(spark, odd_dataset, folder)
    )


def test_changelog_compaction_is_idempotent(spark, odd_dataset, folder):
    retained_count = compact_changelog(spark, odd_dataset, folder).count()
    compacted_df = BatchFolder(spark, f"{folder}/compacted").read(MESSAGE)
    assert_rows_equal(
        updates.compact_changelog(compacted_df),
        [(*row, 0) for row in rows_of(compacted_df)],
    )
    assert compacted_df.count() == retained_count


def test_tail_updates_stops_at_limit(spark, folder, log):
    changelog = log("changelog")
    output = BatchFolder(spark, f"{folder}/followed")
    changelog.append(
        messages(
            spark,
            make_city_update(2, 1),
            make_city_update(1, 1),
            make_city_update(0, 1, msg_value=None),
        )
    )
    assert (
        tail_updates(changelog.stream(), 3, output, Run(f"{folder}/progress")).count()
        == 2
    )

    changelog.append(messages(spark, make_city_update(4, 1), make_city_update(3, 1)))
    tailed_df = tail_updates(
        changelog.stream(), 3, output, Run(f"{folder}/progress", "1 second")
    )
    assert rows_of(tailed_df, "seq_no", "msg_offset") == [(1, 1), (2, 2), (3, 3)]
    assert not spark.streams.active


@pytest.mark.parametrize(("batches", "needed"), [(1, 1), (10, 2)])
def test_tail_replay_consumes_only_required_batches(
    spark, folder, run, batches, needed
):
    messages_df = messages(
        spark, *(make_city_update(offset, 1) for offset in reversed(range(100)))
    )
    replay = Replay(messages_df, ARRIVAL_ORDER, f"{folder}/replay", batches)
    tailed_df = tail_replay(replay, 15, BatchFolder(spark, f"{folder}/followed"), run)
    assert_rows_equal(tailed_df.select("seq_no", "msg_offset"), enumerate(range(15), 1))
    assert len(list(Path(folder, "replay", "inbox").iterdir())) == needed
