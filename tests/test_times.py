from tallyhall.functions import times
from tests.builders import make_df


def parse_to_iso(spark, texts, parser):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", times.format_iso_timestamp(parser("text"))).collect())


def test_parse_instant_accepts_only_valid_timestamps_with_time_zone(spark):
    expected = {
        "2026-05-10T14:30:00Z": "2026-05-10T14:30:00.000000Z",
        "2026-05-10T14:30:00.5+02:00": "2026-05-10T12:30:00.500000Z",
        "2024-02-29T23:59:59.999999-00:30": "2024-03-01T00:29:59.999999Z",
    }
    expected |= dict.fromkeys([None, "", "60000", "2026-05-10"])
    expected |= dict.fromkeys(["2026-05-10T14:30:00", "2026-05-10 14:30:00Z"])
    expected |= dict.fromkeys(
        ["2026-02-29T00:00:00Z", "2026-05-10T24:00:00Z", "2026-05-10T14:30:60Z"]
    )
    expected |= dict.fromkeys(
        ["2026-05-10T14:30:00Z\n", " 2026-05-10T14:30:00Z", "2026-05-10T14:30:00.Z"]
    )
    assert parse_to_iso(spark, expected, times.parse_instant) == expected


def test_parse_minute_bucket_accepts_epoch_millis_or_iso_timestamp(spark):
    expected = {
        "1778423400000": "2026-05-10T14:30:00.000000Z",
        "2026-05-10T14:30:00Z": "2026-05-10T14:30:00.000000Z",
        "60000": "1970-01-01T00:01:00.000000Z",
    }
    expected |= dict.fromkeys(["", "n/a", "-5", "1.5", "9" * 14, "9" * 30])
    assert parse_to_iso(spark, expected, times.parse_minute_bucket) == expected


def test_period_start_truncates_to_utc_hour_including_before_epoch(spark):
    expected = {
        "2026-05-10T14:59:59.999999Z": "2026-05-10T14:00:00.000000Z",
        "2026-05-10T15:00:00Z": "2026-05-10T15:00:00.000000Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:00:00.000000Z",
    }
    hours = parse_to_iso(
        spark,
        expected,
        lambda column: times.period_start(times.parse_instant(column), times.HOUR),
    )
    assert hours == expected
