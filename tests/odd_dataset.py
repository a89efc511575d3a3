"""A small synthetic dataset dominated by edge-case values, ties and skewed keys.

Values are drawn from short lists, so rows collide on every key. Malformed strings are intentional.
"""

import json
import random
from pathlib import Path

from tallyhall import schemas
from tests.builders import (
    NOON_MILLIS,
    timestamp_at,
    iso_timestamp_at,
    message,
    make_vote,
    write_dataset,
)

_CITIES = ["41007"] * 5 + ["01001", "1001", "2B031", "é", " ", "", None]
_DEPARTMENTS = ["41"] * 3 + ["07", "7", "0", "", None]
_CANDIDATE_IDS = ["C01"] * 6 + [
    "C02",
    "C02",
    "C03",
    "7",
    "c01",
    " C03",
    "C99",
    "",
    None,
]
_BLOCKS = ["gauche", "gauche", "centre", "Centre", "autre", "", None]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "60000",
    "2026-02-30T10:00:00Z",
    "2026-05-10T24:00:00Z",
    "2026-05-10 12:00:00Z",
    "2026-05-10T12:00:00",
    "2026-05-10T12:00:00.1234567Z",
    "2026-05-10T12:00:00Z\n",
    "2026-05-10T14:00:00+02:00",
    "2026-05-10T06:29:59.9-05:30",
    "1969-12-31T23:59:59.5Z",
]
_MALFORMED_JSON = [
    "",
    "  ",
    "null",
    "42",
    '"ping"',
    "[]",
    "{",
    "{'a': 1}",
    "{} x",
    "{}{}",
    '{"a":1,"a":2}',
]
_FALSY_VALUES = [None, "", 0, 0.0, False, [], {}]
_BUCKETS = [
    str(NOON_MILLIS + 60_000 * n) for n in (0, 0, 1, 2, 40, -360, -361, 479, 480)
] + [
    "2026-05-10T12:00:00Z",
    "2026-05-10T14:01:30+02:00",
    "60000",
    "9" * 18,
    "-5",
    "n/a",
    "",
]

_CANDIDATES = [
    (7, "C02", 'Élan, "le vrai"', "ELAN", "droite"),
    (1, "C01", " Liste\ndu Pont ", "PONT", "gauche"),
    (2, "C02", "Ancien nom", "VIEUX", "centre"),
    (3, "C03", None, None, None),
    (4, "", "En attente", "", "autre"),
    (5, None, "Sans numéro", "PONT", "autre"),
    (6, "7", "a\\b\r\nc\rd", "", ""),
    (8, "C04", "#Sans voix", "PONT", "ruraliste"),
]
_COMMUNES = [
    (9, "41007", "Grand-Bourg", "41", "R1", 300, {"lon": 0.5, "lat": 0.5}),
    (1, "41007", "Vieux-Bourg", "40", "R0", 100, {"lon": 5.0, "lat": 5.0}),
    (2, "01001", "Côte-Brève", "07", "R1", 20, {"lon": 0.52, "lat": 0.5}),
    (3, "01001", "", "01", None, 0, {"lon": 0.51, "lat": 0.5}),
    (4, "2B031", None, "2B", "R2", None, None),
    (5, "", "Sans Code", "41", "R1", 10, {"lon": 0.5, "lat": 0.5}),
    (6, None, "Sans Code", "41", "R1", 10, None),
    (7, " ", " ", "", "", 5, {"lon": float("nan"), "lat": 1.0}),
    (8, "1001", 'Le "Tronqué"', None, "R2", 7, {"lon": None, "lat": 1e300}),
]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Write all tables to the folder and return its path."""
    rng = random.Random(seed)
    square = [
        {"lon": x, "lat": y}
        for x, y in ((0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0))
    ]
    file_names = ["a.jsonl", "a.jsonl", "_b c+d%20é.jsonl", "007", "x/y.gz"]
    tables = {
        "votes": [_random_typed_vote(rng) for _ in range(500)]
        + [make_vote(vote_id="burst")] * 12,
        "vote_log": _random_log_rows(
            rng,
            lambda: (schemas.RAW_TOPIC, rng.choice(_CITIES), _random_vote_json(rng)),
        ),
        "vote_file_lines": [
            (rng.choice(file_names), n, _random_vote_json(rng) or "")
            for n in range(200)
        ],
        "count_updates": _random_log_rows(rng, lambda: _update(rng)),
        "stored_city_minute": _random_stored_counts(
            rng, _CITIES, _BUCKETS, _CANDIDATE_IDS
        ),
        "stored_candidate_city": _random_stored_counts(
            rng, _CANDIDATE_IDS, _CITIES, _BUCKETS
        ),
        "stored_department_block": _random_stored_counts(rng, _DEPARTMENTS, _BLOCKS)
        + [("99", "centre", None)],
        "candidates": _CANDIDATES,
        "communes": _COMMUNES,
        "department_shapes": [
            (2, "41", "Carré", square),
            (3, "99", None, None),
            (4, None, "", square[:2]),
        ],
        "party_colours": [("PONT", "#112233"), ("C99", "#445566")],
    }
    return write_dataset(folder, tables)


def _random_timestamp(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    return iso_timestamp_at(
        rng.randrange(-40, 40) * 900 + rng.choice([0, 0, 0, 1e-6, 59.999999, 60])
    )


def _random_typed_vote(rng: random.Random) -> dict:
    return make_vote(
        vote_id=rng.choice(
            ["hot"] * 4 + [f"v{rng.randrange(150)}"] * 10 + ["0", " ", "", None]
        ),
        event_time=_random_timestamp(rng),
        ingestion_ts=_random_timestamp(rng),
        city_code=rng.choice(_CITIES),
        city_name=rng.choice(["Grand-Bourg", "GRAND-BOURG", "a\tb\n", "", None]),
        department_code=rng.choice(_DEPARTMENTS),
        region_code=rng.choice(["R1", "R2", "", None]),
        polling_station_id=rng.choice(["PS_001"] * 4 + ["PS:2", "", None]),
        candidate_id=rng.choice(_CANDIDATE_IDS),
        candidate_block=rng.choice(_BLOCKS),
        channel=rng.choice(["booth"] * 4 + ["mobile", "Mobile", "", None]),
        signature_ok=rng.choice([True] * 10 + [False, None]),
        voter_hash=rng.choice(
            ["vh_hot"] * 3 + [f"vh_{rng.randrange(150)}"] * 5 + ["", None]
        ),
    )


def _random_vote_json(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "{}", *_MALFORMED_JSON])
    fields = _random_typed_vote(rng)
    for name in rng.sample(
        [*fields, "error_reason", "VOTE_ID", "détail"], rng.randrange(3)
    ):
        fields[name] = rng.choice(
            [*_FALSY_VALUES, 1, 7, 41007, 2.5, True, "true", [1], {"vote_id": "x"}]
        )
    if rng.random() < 0.3:
        del fields[rng.choice(list(fields))]
    return rng.choice(["", " "]) + json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _update(rng: random.Random) -> tuple:
    counts = [
        1,
        2,
        5,
        -3,
        3.75,
        "7",
        "+8",
        "3.5",
        "1e2",
        "x",
        True,
        [1],
        2**63,
        1e30,
        "9" * 30,
    ]
    topic = rng.choice(
        [
            "VOTE_COUNT_BY_DEPT_BLOCK",
            "VOTE_COUNT_BY_CITY_MINUTE",
            "vote_agg_city_minute",
        ]
    )
    values_by_aliases = {
        ("DEPARTMENT_CODE_V", "DEPARTMENT_CODE"): [*_DEPARTMENTS, 41],
        ("BLOCK_V", "CANDIDATE_BLOCK"): _BLOCKS,
        ("CITY_CODE_V", "CITY_CODE"): [*_CITIES, 41007],
        ("CANDIDATE_ID_V", "CANDIDATE_ID"): _CANDIDATE_IDS,
        ("WINDOWSTART", "WINDOW_START"): [
            NOON_MILLIS,
            NOON_MILLIS,
            "2026-05-10T12:00:00Z",
        ],
        ("TOTAL_VOTES",): counts,
        ("VOTES_IN_MINUTE",): counts,
    }
    fields = {}
    for aliases, values in values_by_aliases.items():
        for name in rng.sample(
            [*aliases, *map(str.lower, aliases)], rng.choice([0, 1, 1, 1, 2, 2])
        ):
            fields[name] = rng.choice(values if rng.random() < 0.8 else _FALSY_VALUES)
    keys = [
        None,
        b"",
        b'{"CITY_CODE":"41007","CANDIDATE_ID":"C01"}\x00\x9e\xff',
        b"\xe2C02|2B031|\xf0123456",
    ]
    value = (
        json.dumps(fields)
        if rng.random() < 0.9
        else rng.choice([None, *_MALFORMED_JSON])
    )
    return topic, rng.choice(keys), value


def _random_log_rows(rng: random.Random, make_entry) -> list[dict]:
    rows, offsets = [], {}
    for _ in range(400):
        topic, key, value = make_entry()
        partition = rng.choice([0, 0, 1, 5])
        offset = offsets.get((topic, partition), 0) + rng.choice([1, 1, 40_000])
        offsets[topic, partition] = offset
        msg_time = timestamp_at(
            3630 + rng.randrange(-8, 8) * 15 + rng.choice([0, -0.001])
        )
        rows.append(
            message(
                offset,
                value,
                topic=topic,
                partition_no=partition,
                msg_time=msg_time,
                msg_key=key,
            )
        )
    rng.shuffle(rows)
    return rows


def _random_stored_counts(rng: random.Random, *domains: list) -> list[tuple]:
    keys = {tuple(rng.choice(domain) or "" for domain in domains) for _ in range(150)}
    return [(*key, rng.choice([None, 0, 1, 2, 2, 1500])) for key in sorted(keys)]
