"""Tests for raw message routing. The invalid payloads are synthetic test data."""

import json

from tallyhall.operators.validation import route_messages
from tallyhall.plans.validation import validate_raw_votes
from tallyhall.schemas import REJECTED_TOPIC, VALID_TOPIC
from tallyhall.sources.dataset import Dataset
from tallyhall.streaming.runtime import await_queries
from tallyhall.streaming.validator import start_validator
from tests.builders import message, messages, make_vote
from tests.comparing import rows_of, json_equals, parse_strict_json_object
from tests.failures import fails_after, wait_for_failure


def reference_rejection_reason(fields, candidate_ids):
    if fields is None:
        return "MALFORMED_PAYLOAD"
    violations = {
        "INVALID_SIGNATURE": json.dumps(fields.get("signature_ok")) != "true",
        "MISSING_VOTE_ID": not fields.get("vote_id"),
        "UNKNOWN_CANDIDATE": fields.get("candidate_id") not in candidate_ids,
    }
    return next(
        (reason for reason, is_violated in violations.items() if is_violated), None
    )


def test_first_failed_rule_determines_error_reason(spark, candidates):
    cases = [
        (make_vote(), None),
        (make_vote(vote_id=" ", city_code=None, event_time="n/a"), None),
        (make_vote(vote_id=7, candidate_id="C02"), None),
        (make_vote(signature_ok=1), "INVALID_SIGNATURE"),
        (make_vote(signature_ok="true"), "INVALID_SIGNATURE"),
        (
            make_vote(signature_ok=False, vote_id="", candidate_id="C99"),
            "INVALID_SIGNATURE",
        ),
        (make_vote(vote_id=0.0, candidate_id="C99"), "MISSING_VOTE_ID"),
        (make_vote(candidate_id="c01"), "UNKNOWN_CANDIDATE"),
        (make_vote(candidate_id=""), "UNKNOWN_CANDIDATE"),
        (make_vote(candidate_id=["C01"]), "UNKNOWN_CANDIDATE"),
        ("{bad", "MALFORMED_PAYLOAD"),
        (None, "MALFORMED_PAYLOAD"),
    ]
    raw_df = messages(
        spark, *(message(offset, value) for offset, (value, _) in enumerate(cases))
    )
    reasons = dict(
        route_messages(raw_df, candidates)
        .select("msg_offset", "error_reason")
        .collect()
    )
    assert reasons == {offset: reason for offset, (_, reason) in enumerate(cases)}


def test_routing_matches_reference_implementation(spark, odd_dataset):
    dataset = Dataset(spark, odd_dataset)
    candidate_ids = [
        row.candidate_id for row in dataset["candidates"].collect() if row.candidate_id
    ]
    pending_payloads = {
        (row.partition_no, row.msg_offset): row.msg_value
        for row in dataset["vote_log"].collect()
    }
    for row in validate_raw_votes(spark, odd_dataset).collect():
        payload = pending_payloads.pop((row.partition_no, row.msg_offset))
        fields = parse_strict_json_object(payload)
        reason = reference_rejection_reason(fields, candidate_ids)
        city_code = (fields or {}).get("city_code") or "UNKNOWN"
        assert row.error_reason == reason
        assert row.out_topic == (REJECTED_TOPIC if reason else VALID_TOPIC)
        assert row.out_key == (
            city_code
            if isinstance(city_code, str)
            else json.dumps(city_code, separators=",:")
        )
        if reason:
            expected_fields = {"raw_payload": payload} if fields is None else fields
            assert json_equals(
                row.out_value, {**expected_fields, "error_reason": reason}
            )
        else:
            assert row.out_value == payload
    assert not pending_payloads


def test_restart_resumes_from_checkpoint_and_new_run_reprocesses_all_messages(
    spark, candidates, log, run
):
    raw_log, output_log = log("raw"), log("validated")

    def run_validator(sink=output_log, stream_run=run):
        return await_queries(
            start_validator(raw_log.stream(), candidates, sink, stream_run)
        )

    assert run_validator() == {}
    raw_log.append(messages(spark, message(0, make_vote()), message(1, "{bad")))
    assert run_validator() == {"total": 2, "valid": 1, "rejected": 1}
    assert run_validator() == {}
    raw_log.append(messages(spark, message(2, make_vote())))
    assert run_validator() == {"total": 1, "valid": 1, "rejected": 0}
    routed_rows = rows_of(output_log.read(), "msg_offset", "topic")
    assert routed_rows == [(0, VALID_TOPIC), (1, REJECTED_TOPIC), (2, VALID_TOPIC)]

    assert run_validator(log("again"), run.part("new"))["total"] == 3
    assert rows_of(log("again").read()) == rows_of(output_log.read())


def test_crash_after_write_does_not_duplicate_messages(spark, candidates, log, run):
    raw_log, output_log = log("raw"), log("validated")
    raw_log.append(
        messages(spark, message(0, make_vote()), message(1, make_vote(vote_id="")))
    )
    with fails_after(type(output_log), "append"):
        wait_for_failure(start_validator(raw_log.stream(), candidates, output_log, run))
    await_queries(start_validator(raw_log.stream(), candidates, output_log, run))
    assert rows_of(output_log.read(), "msg_offset") == [(0,), (1,)]
