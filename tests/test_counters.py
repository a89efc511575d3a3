import json

import pytest
from pyspark.errors import StreamingQueryException

from tallyhall.core.session import LOCAL_DISK_SETTINGS
from tallyhall.core.tables import KeyedTable
from tallyhall.operators import counts
from tallyhall.operators.validation import route_messages
from tallyhall.schemas import VALID_TOPIC
from tallyhall.sources.logs import FolderLog
from tallyhall.streaming.counters import CountStore, stream_count_input, start_counts
from tallyhall.streaming.runtime import await_queries
from tests.builders import NOON_MILLIS, timestamp_at, message, messages, make_vote
from tests.comparing import assert_rows_equal
from tests.failures import fails_after, wait_for_failure


def read_published_updates(changelog, count_spec):
    return [
        json.loads(row.msg_value)
        for row in changelog.read(count_spec.topic).orderBy("msg_offset").collect()
    ]


def test_counts_resume_after_restart_and_publish_only_changes(
    spark, candidates, folder, log, run, configure
):
    for setting in LOCAL_DISK_SETTINGS:
        configure(setting, None)
    raw_log = log("raw")
    changelog = log("changelog")
    store = CountStore(spark, f"{folder}/counts")

    def append_and_process(*rows):
        raw_log.append(messages(spark, *rows))
        await_queries(
            *start_counts(
                route_messages(raw_log.stream(), candidates), store, changelog, run
            )
        )

    null_key_vote = make_vote(candidate_id="C02", city_code=None, candidate_block=None)
    append_and_process(
        message(0, make_vote(), msg_time=timestamp_at(59.999)),
        message(1, null_key_vote),
        message(2, "{bad"),
    )
    append_and_process(
        message(3, make_vote(), msg_time=timestamp_at(60)),
        message(4, make_vote(), msg_time=timestamp_at(0)),
    )

    assert_rows_equal(store.read(counts.BY_CANDIDATE), [("C01", 3), ("C02", 1)])
    assert_rows_equal(store.read(counts.BY_DEPARTMENT_BLOCK), [("01", "gauche", 3)])
    assert_rows_equal(store.read(counts.BY_REASON), [("MALFORMED_PAYLOAD", 1)])
    window_bounds = [NOON_MILLIS + 60_000 * n for n in range(3)]
    assert_rows_equal(
        store.read(counts.BY_CITY_MINUTE),
        [
            ("01001", "C01", *window_bounds[:2], 2),
            ("01001", "C01", *window_bounds[1:], 1),
            (None, "C02", *window_bounds[:2], 1),
        ],
    )
    assert_rows_equal(store.rejection_kpis(), [(4, 1, 0.2)])

    updates = read_published_updates(changelog, counts.BY_CANDIDATE)
    assert len(updates) == 3 and updates[-1] == {
        "CANDIDATE_ID_V": "C01",
        "TOTAL_VOTES": 3,
    }
    assert len(read_published_updates(changelog, counts.BY_REASON)) == 1


@pytest.mark.parametrize("last_write", [(KeyedTable, "upsert"), (FolderLog, "append")])
def test_crash_after_write_counts_each_vote_exactly_once(
    spark, candidates, folder, log, run, last_write
):
    raw_log = log("raw")
    changelog = log("changelog")
    store = CountStore(spark, f"{folder}/counts")
    raw_log.append(messages(spark, message(0, make_vote()), message(1, make_vote())))

    def start_queries():
        routed_df = route_messages(raw_log.stream(), candidates)
        return start_counts(routed_df, store, changelog, run, [counts.BY_CANDIDATE])

    with fails_after(*last_write):
        wait_for_failure(*start_queries())
    raw_log.append(messages(spark, message(2, make_vote())))
    await_queries(*start_queries())
    assert_rows_equal(store.read(counts.BY_CANDIDATE), [("C01", 3)])
    assert [
        update["TOTAL_VOTES"]
        for update in read_published_updates(changelog, counts.BY_CANDIDATE)
    ] == [2, 3]


def test_count_queries_do_not_read_payload_column(
    spark, candidates, folder, log, run, capsys
):
    log("validated").append(
        route_messages(
            messages(spark, message(0, make_vote()), message(1, None)), candidates
        )
    )
    queries = start_counts(
        stream_count_input(log("validated")),
        CountStore(spark, folder),
        log("changelog"),
        run,
    )
    for query in queries:
        query.awaitTermination()
        query.explain()
    plans = capsys.readouterr().out
    assert (
        plans.count("FileScan parquet") == 4
        and "msg_value" not in plans
        and "json" not in plans.lower()
    )


def test_log_without_count_columns_raises(spark, folder, log, run):
    log("validated").append(messages(spark, message(0, make_vote(), topic=VALID_TOPIC)))
    votes_df = stream_count_input(log("validated"))
    with pytest.raises(
        StreamingQueryException, match="lacks the validator's count columns"
    ):
        await_queries(
            *start_counts(
                votes_df,
                CountStore(spark, folder),
                log("changelog"),
                run,
                [counts.BY_CANDIDATE],
            )
        )
