import os
import time
from pathlib import Path

import pytest

from tallyhall.core.tables import BatchFolder
from tallyhall.operators.counts import SERVED_COUNTS
from tallyhall.plans.counting import stream_freshness_monitor
from tallyhall.sources.dataset import Dataset
from tallyhall.streaming.counters import stream_count_input, start_counts
from tallyhall.streaming.election_night import (
    ElectionNight,
    NightOutputs,
    CountMismatchError,
)
from tallyhall.streaming.freshness import record_freshness
from tallyhall.streaming.runtime import Run, await_queries
from tests.builders import NOON_MILLIS, message, messages, make_vote
from tests.comparing import assert_rows_equal, rows_of


@pytest.fixture
def outputs(spark, folder):
    return NightOutputs(spark, f"{folder}/night")


@pytest.fixture
def night(log, candidates, outputs, run):
    return ElectionNight(log("raw"), candidates, outputs, run.checkpoint)


def test_pipeline_resumes_and_counts_empty_block_as_autre(spark, log, night, outputs):
    log("raw").append(
        messages(
            spark, message(0, make_vote(candidate_block="autre")), message(1, None)
        )
    )
    night.catch_up()
    new_votes = [
        make_vote(candidate_block=""),
        make_vote(city_code="", department_code=""),
        make_vote(city_code=None),
    ]
    log("raw").append(
        messages(
            spark,
            *(message(offset, value) for offset, value in enumerate(new_votes, 2)),
        )
    )
    night.catch_up()

    tables = outputs.serving.read()
    assert_rows_equal(
        tables.department_block, [("01", "autre", 2), ("01", "gauche", 1)]
    )
    assert_rows_equal(tables.city_minute, [("01001", str(NOON_MILLIS), "C01", 2)])
    assert_rows_equal(
        tables.candidate_city.select(*tables.city_minute.columns),
        rows_of(tables.city_minute),
    )


def test_messages_validated_twice_raise_count_mismatch(
    spark, log, night, candidates, outputs, folder
):
    log("raw").append(messages(spark, message(0, make_vote())))
    await_queries(*night.stages[0]())
    with pytest.raises(CountMismatchError, match="1 raw messages, but 2 valid"):
        ElectionNight(
            log("raw"), candidates, outputs, f"{folder}/lost_progress"
        ).catch_up()


def test_pipeline_started_on_empty_log_processes_new_votes(spark, log, night, outputs):
    queries = night.start("500 milliseconds")
    try:
        for sent_count in (1, 2):
            log("raw").append(messages(spark, message(sent_count, make_vote())))
            deadline = time.monotonic() + 120
            while rows_of(outputs.serving.read().department_block) != [
                ("01", "gauche", sent_count)
            ]:
                assert time.monotonic() < deadline and all(
                    query.isActive for query in queries
                )
                time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()


def test_running_pipeline_stops_on_count_mismatch(
    spark, log, night, candidates, outputs, folder
):
    log("raw").append(messages(spark, message(0, make_vote())))
    night.check_balance()
    await_queries(*night.stages[0]())
    night.check_balance()
    with pytest.raises(CountMismatchError, match="1 raw messages, but 2 valid"):
        ElectionNight(
            log("raw"), candidates, outputs, f"{folder}/lost_progress"
        ).keep_running("1 second", 1)
    assert not spark.streams.active


def test_stalled_stage_misses_freshness_target_on_first_check(
    spark, log, candidates, folder
):
    raw_log = log("raw é 1+%")
    outputs = NightOutputs(spark, f"{folder}/night")
    pipeline = ElectionNight(raw_log, candidates, outputs, f"{folder}/progress")

    def get_stale_backlogs_after_one_hour():
        for file in Path(folder).rglob("*.parquet"):
            os.utime(file, (0, file.stat().st_mtime - 3600))
        freshness_rows = record_freshness(
            pipeline.backlogs(), BatchFolder(spark, f"{folder}/readings")
        ).collect()
        assert all(
            row.seconds_behind >= 3600 if row.backlog else row.within_goal
            for row in freshness_rows
        )
        return {row.stage: row.backlog for row in freshness_rows if not row.within_goal}

    raw_log.append(
        messages(
            spark, message(0, make_vote()), message(1, make_vote()), message(2, None)
        )
    )
    assert get_stale_backlogs_after_one_hour() == {"validator": 3, "end_to_end": 3}
    pipeline.catch_up()
    assert get_stale_backlogs_after_one_hour() == {}

    raw_log.append(messages(spark, message(3, make_vote())))
    await_queries(*pipeline.stages[0]())
    other_counts = [
        count for count in SERVED_COUNTS if count.name != "vote_count_by_dept_block"
    ]
    votes_df = stream_count_input(outputs.validated)
    await_queries(
        *start_counts(
            votes_df,
            outputs.counts,
            outputs.changelog,
            Run(f"{folder}/progress/counts"),
            other_counts,
        )
    )
    # Corrupt the already processed files to verify that the freshness check does not open them.
    for file in Path(outputs.validated.path).glob("batch=000000000-*/*/*.parquet"):
        original_mtime = file.stat().st_mtime
        file.write_bytes(b"spoiled")
        os.utime(file, (0, original_mtime))
    assert get_stale_backlogs_after_one_hour() == {
        "vote_count_by_dept_block": 1,
        "loader": 1,
        "end_to_end": 2,
    }


def test_backlog_moves_downstream_and_drains_to_zero(spark, small_dataset):
    rows = stream_freshness_monitor(spark, small_dataset).collect()
    readings = {(row.reading_no, row.stage): row for row in rows}
    assert (
        readings[1, "validator"].backlog
        == Dataset(spark, small_dataset)["vote_log"].count()
    )
    backlogged_keys = {
        key
        for key, row in readings.items()
        if row.backlog and row.stage != "end_to_end"
    }
    assert backlogged_keys == {
        (1, "validator"),
        *((2, count.name) for count in SERVED_COUNTS),
        (3, "loader"),
    }
    assert readings[4, "end_to_end"][3:] == (0, None, 0, True)
