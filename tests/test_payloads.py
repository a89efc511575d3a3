"""Test parsing of JSON payloads and loosely typed numbers. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tallyhall.functions.numbers import parse_count_lenient, parse_count_strict
from tallyhall.functions.payloads import (
    Payload,
    is_truthy,
    is_true,
    json_type,
    string_or_null,
    parse_typed_fields,
)
from tallyhall.schemas import BOOLEAN, TEXT, struct
from tests.builders import make_df
from tests.comparing import json_equals, parse_strict_json_object

PAYLOAD = Payload("text")


def evaluate(spark, payloads, expression):
    """Return a mapping from each payload string to the expression's value."""
    parsed_df = PAYLOAD.parse(
        make_df(spark, "text string", [(payload,) for payload in payloads])
    )
    return dict(
        parsed_df.withColumn("note", F.lit('é"}')).select("text", expression).collect()
    )


def evaluate_field(spark, literals, expression):
    """Return a mapping from each JSON literal to the expression's value when field ``a`` holds that literal."""
    results = evaluate(
        spark, [f'{{"a": {literal}}}' for literal in literals], expression
    )
    return {literal: results[f'{{"a": {literal}}}'] for literal in literals}


def test_is_object_accepts_only_a_single_strict_json_object(spark):
    valid = [
        "{}",
        ' \t{"a": 1}\r\n',
        '{"a": {"a": [1, {}]}}',
        '{"a": 1, "A": 2}',
        '{"": "]"}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"a": 1}]',
        "{",
        '{"a": 1',
        "{'a': 1}",
        "{a: 1}",
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x\ty"}',
        '{"a": 1, "a": 1}',
        '{"a": 1} // c',
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        '{"a": 1},0] x',
        "{}}",
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert evaluate(spark, expected, PAYLOAD.is_object) == expected


@pytest.mark.parametrize("last_value", ["null", '[true, {"a": null, "b": {}}]'])
def test_is_object_matches_python_parser_on_fuzzed_input(spark, last_value):
    rng, payloads = random.Random(0), set()
    for _ in range(5000):
        chars = list(
            f'{{"a": "x\\"y", "b": -1.5e2, "ab": "\\u00e9", "c": {last_value}}}'
        )
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(chars) + 1)
            chars[start : start + rng.randrange(3)] = rng.choice(
                ["", *'{}[]",:\\ ab0.-\n']
            )
        payloads.add("".join(chars))
    expected = {
        payload: parse_strict_json_object(payload) is not None for payload in payloads
    }
    assert evaluate(spark, payloads, PAYLOAD.is_object) == expected and 100 < sum(
        expected.values()
    )


def test_booleans_and_strings_are_not_coerced_from_other_types(spark):
    booleans = {"true": True, "false": False, 'true, "b": "true"': True}
    booleans |= dict.fromkeys(
        ['"true"', '"\\u0074rue"', '"tru\\u0065"', "1", "null", "[true]"], False
    )
    assert evaluate_field(spark, booleans, is_true(PAYLOAD["a"])) == booleans
    strings = {
        '"C01"': "C01",
        '"7"': "7",
        '"[]"': "[]",
        **dict.fromkeys(["7", "-1", "true", "[]", "1e400"]),
    }
    assert evaluate_field(spark, strings, string_or_null(PAYLOAD["a"])) == strings


def test_empty_values_of_every_type_are_falsy(spark):
    expected = dict.fromkeys(
        ["null", '""', "0", "-0", "0.0", "-0.00", "0e5", "false", "[ ]", "{ }"], False
    )
    expected |= dict.fromkeys(
        ['" "', '"0"', '"null"', '"false"', '"[]"', "7", "0.1", "true", "[0]"], True
    )
    assert evaluate_field(spark, expected, is_truthy(PAYLOAD["a"])) == expected
    assert (
        evaluate(spark, ['{"A": 1, "b": {"a": 1}}'], is_truthy(PAYLOAD["a"])).popitem()[
            1
        ]
        is False
    )


def test_text_unescapes_strings_and_serializes_other_values(spark):
    expected = {
        '"\\u00e9 \\"x\\""': 'é "x"',
        '"null"': "null",
        "null": None,
        "41007": "41007",
        "0.0": "0.0",
        "false": "false",
        "[ ]": "[]",
        '{"z": 1, "b": [2.0]}': '{"z":1,"b":[2.0]}',
    }
    assert evaluate_field(spark, expected, PAYLOAD.text("a")) == expected


def test_json_types(spark):
    expected = {
        '"true"': "string",
        "true": "boolean",
        "null": "null",
        "[1]": "array",
        '{"b": 1}': "object",
    }
    expected |= dict.fromkeys(["1", "0.0", "1e3", "9" * 50], "number")
    assert evaluate_field(spark, expected, json_type(PAYLOAD["a"])) == expected


def test_setting_a_field_preserves_other_values_and_types(spark):
    other_fields = [
        {},
        {"é\n": "à\\", "nested": {"note": 1, "list": [None, {}]}, "none": None},
        {
            "whole": 2.0,
            "deep": [{"x": 100.0}],
            "text": "2.0",
            "none": None,
            "flag": True,
            "empty": "",
        },
        {"text": ', "note": "x"}', "ends": "a,", "last": 2.0},
        {"huge": 10**45, "fraction": 0.25, "long": "x" * 20_000},
    ]
    existing_notes = [{}, {"note": [1]}, {"note": None}, {"note": 'a",}\\'}]
    payloads = [
        json.dumps(merged)
        for fields in other_fields
        for note in existing_notes
        for merged in (fields | note, note | fields)
    ]
    payloads += [" { } ", '{"\\u006eote": 1, "b": 2}', '{\n"note"\t: 1e3 ,"b":2 }']
    for payload, updated in evaluate(
        spark, payloads, PAYLOAD.with_fields("note")
    ).items():
        assert (
            json_equals(updated, {**json.loads(payload), "note": 'é"}'})
            and "é" in updated
        )


def test_type_mismatch_in_one_field_does_not_null_other_columns(spark):
    invalid_flags = ("1", '"true"', '""', "[true]", '{"b": 1}')
    rows = [(f'{{"a": 7, "flag": {flag}, "b": "x"}}',) for flag in invalid_flags]
    columns = parse_typed_fields("text", struct(a=TEXT, flag=BOOLEAN, b=TEXT, B_=TEXT))
    assert set(make_df(spark, "text string", rows).select(columns).collect()) == {
        ("7", None, "x", None)
    }


def test_parse_count_strict(spark):
    expected = {
        "7": 7,
        "3.75": 3,
        "-3.75": -3,
        "1e3": 1000,
        '"7"': 7,
        '"-07"': -7,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        ['"3.5"', '"1e3"', '"7 voix"', "true", "[1]", str(2**63), "1e30", f'"{2**63}"']
    )
    assert evaluate_field(spark, expected, parse_count_strict(PAYLOAD["a"])) == expected


def test_parse_count_lenient(spark):
    expected = {
        '"3.7"': 3,
        '" -3.7 "': -3,
        '".5"': 0,
        '"5."': 5,
        '"+1.5E2"': 150,
        '"1e-999999999"': 0,
    }
    expected |= {
        f'"{2**63 - 1}.9"': 2**63 - 1,
        f'"-{2**63}"': -(2**63),
        '"0.99999999999999999999999"': 0,
    }
    expected |= {
        '".99999999999999999999999"': 0,
        '"9007199254740993e0"': 9007199254740993,
    }
    expected |= dict.fromkeys(
        ['"x"', '""', '"NaN"', '"1d"', '"0x1"', '"1e999999999"', f'"{2**63}"', "false"]
    )
    count_col = parse_count_lenient(PAYLOAD["a"])
    assert evaluate_field(spark, expected, count_col) == expected
