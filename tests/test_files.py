"""Tests for file import and export. The malformed lines are synthetic test data."""

import csv
import glob
import json
from pathlib import Path

import pytest

from tallyhall import schemas
from tallyhall.operators import lookups, reports
from tallyhall.plans.files import publish_file_votes
from tallyhall.sources import geojson, list_files, vote_files
from tallyhall.sources.dashboard import refresh_map
from tallyhall.sources.dataset import Dataset
from tallyhall.sources.ledger import VoteLedger, backfill_departments
from tallyhall.sources.logs import FolderLog, stream_parquet
from tallyhall.sources.vote_tables import VoteTables
from tallyhall.streaming import intake
from tallyhall.streaming.runtime import await_queries
from tests.builders import (
    CANDIDATES,
    COMMUNES,
    make_df,
    iso_timestamp_at,
    make_vote,
    votes,
)
from tests.comparing import (
    assert_rows_equal,
    rows_of,
    json_equals,
    parse_strict_json_object,
)


def make_file_lines_df(spark, **files):
    rows = [
        (name, line_no, json.dumps(vote))
        for name, file_votes in files.items()
        for line_no, vote in enumerate(file_votes, 1)
    ]
    return make_df(spark, schemas.FILE_LINE, rows)


def test_candidate_file_is_standard_csv_in_line_order(spark, folder):
    rows = [*CANDIDATES, (0, " C09 ", 'a,"b"\\\nc', "", None)]
    path = list_files.write_candidates(make_df(spark, schemas.CANDIDATE, rows), folder)
    expected = [[value or "" for value in row[1:]] for row in sorted(rows)]
    with open(path, encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [schemas.CANDIDATE.names[1:], *expected]
    numbered_rows = [(line_no, *row) for line_no, row in enumerate(expected, 1)]
    assert_rows_equal(list_files.read_candidates(spark, path), numbered_rows)


def test_reads_candidate_file_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "candidates.csv"
    header = b"candidate_id,candidate_name,party,political_block\r\n"
    path.write_bytes(header + b"C01,a,b,gauche\r\nC01,c,,centre\r\n")
    candidates_df = lookups.latest_candidates(
        list_files.read_candidates(spark, str(path))
    )
    assert_rows_equal(candidates_df, [("C01", "c", "", "centre")])


def test_missing_lookup_files_raise_only_when_required(spark, folder):
    for read in (list_files.read_candidates, list_files.read_communes):
        with pytest.raises(FileNotFoundError, match="absent"):
            read(spark, f"{folder}/absent")
        assert read(spark, f"{folder}/absent", required=False).isEmpty()


def test_commune_file_is_json_array_usable_as_fallback_sample(spark, folder, communes):
    path = list_files.write_communes(communes.orderBy("nom"), folder)
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    assert [entry["nom"] for entry in entries] == [row[2] for row in COMMUNES]
    assert list(entries[0]) == [
        "nom",
        "code",
        "codeDepartement",
        "codeRegion",
        "population",
        "centre",
    ]
    assert rows_of(
        list_files.read_communes(spark, f"{folder}/absent", sample_path=path)
    ) == rows_of(communes)


def test_commune_file_without_valid_entries_raises(spark, folder, communes):
    path = list_files.write_communes(communes.filter("code = ''"), folder)
    with pytest.raises(ValueError, match="no entry with both a code and a name"):
        list_files.read_communes(spark, path)


def test_lookup_import_matches_columns_by_header_and_accepts_both_centre_formats(
    spark, tmp_path
):
    store = list_files.LookupStore(spark, f"{tmp_path}/lists")
    csv_path = tmp_path / "c.csv"
    json_path = tmp_path / "c.json"
    centres = [
        {"type": "Point", "coordinates": [2, 46.5]},
        {"lon": 9.0, "lat": 42.0},
        None,
    ]
    json_path.write_text(
        json.dumps(
            [
                {"code": f"0{n}", "nom": "Bourg", "centre": c}
                for n, c in enumerate(centres)
            ]
        )
    )
    for name in ("Old", "New"):
        csv_path.write_text(
            f"political_block,note,candidate_id,candidate_name\ngauche,x,007,{name}\n",
            "utf-8-sig",
        )
        store.import_files(str(csv_path), str(json_path))

    csv_path.write_text("id,candidate_name\nC01,Lost\n")
    with pytest.raises(ValueError, match="no candidate_id column"):
        store.import_files(str(csv_path), str(json_path))
    assert_rows_equal(store.candidates(), [(1, "007", "New", "", "gauche")])
    assert rows_of(store.communes(), "code", "centre") == [
        ("00", (2, 46.5)),
        ("01", (9, 42)),
        ("02", None),
    ]


def test_export_preserves_nulls_and_accents_and_overwrites_previous_export(
    spark, folder
):
    vote_files.export_votes(votes(spark, make_vote(), make_vote()), folder)
    edge_case_vote = make_vote(city_name=" Côte\n", vote_id=None, channel="")
    path = vote_files.export_votes(votes(spark, edge_case_vote), folder)
    text = "".join(
        part.read_text(encoding="utf-8") for part in Path(path).glob("part-*")
    )
    expected = {name: edge_case_vote[name] for name in schemas.FILE_VOTE.names}
    assert "Côte" in text and json_equals(text, expected)
    assert_rows_equal(vote_files.read_export(spark, folder), [expected.values()])
    assert (
        spark.read.json(folder).count()
        == len(glob.glob(f"{folder}/**/*.json", recursive=True))
        == 1
    )


def test_map_layer_round_trips_as_geojson(spark, folder):
    triangle = [
        {"lon": x, "lat": y}
        for x, y in ((0.0, 0.0), (1.0, 0.0), (float("nan"), 0.0), (0.0, 1.0))
    ]
    shapes_df = make_df(
        spark,
        schemas.DEPARTMENT_SHAPE,
        [(2, "02", None, None), (1, "01", "Côte", triangle)],
    )
    counts_df = make_df(
        spark, schemas.DEPARTMENT_BLOCK, [("01", "gauche", 6), ("01", "centre", 4)]
    )
    shapes_df = shapes_df.withColumn(
        "geometry", geojson.outline_to_polygon("outline")
    ).drop("outline")
    path = geojson.write_layer(reports.map_layer(shapes_df, counts_df), folder)

    with_votes, without_votes = json.loads(Path(path).read_text(encoding="utf-8"))[
        "features"
    ]
    ring = [[0, 0], [1, 0], [0, 1], [0, 0]]
    assert (
        with_votes["geometry"] == {"type": "Polygon", "coordinates": [ring]}
        and without_votes["geometry"] is None
    )
    assert (with_votes["properties"]["fill"], with_votes["properties"]["opacity"]) == (
        "#E3001B",
        pytest.approx(0.68),
    )
    assert without_votes["properties"]["fill"] == "#cccccc"
    assert without_votes["properties"]["opacity"] == pytest.approx(0.515)
    features_df = geojson.read_features(spark, path)
    assert rows_of(features_df, "feature_no", "code", "nom") == [
        (1, "01", "Côte"),
        (2, "02", None),
    ]
    assert [
        [row.lon, row.lat]
        for row in geojson.explode_boundary_points(features_df).collect()
    ] == ring


def test_map_layer_preserves_multipolygon_parts_and_holes(spark, tmp_path):
    rings = [[[x, 0], [x + 1, 0], [x, 1.2345678901234567], [x, 0]] for x in (0, 5, 5.1)]
    multipolygon = {"type": "MultiPolygon", "coordinates": [rings[:1], rings[1:]]}
    feature = {"properties": {"code": "2A", "nom": "Îles"}, "geometry": multipolygon}
    (tmp_path / "shapes.json").write_text(json.dumps({"features": [feature]}, indent=1))
    path = refresh_map(
        make_df(spark, schemas.DEPARTMENT_BLOCK, []),
        f"{tmp_path}/shapes.json",
        f"{tmp_path}/map",
    )
    assert [
        feature["geometry"]
        for feature in json.loads(Path(path).read_bytes())["features"]
    ] == [multipolygon]


@pytest.mark.parametrize("content", [None, "", '{"features": [', "<html>"])
def test_missing_or_malformed_boundary_file_only_logs_warning(
    spark, tmp_path, caplog, content
):
    if content is not None:
        (tmp_path / "shapes.json").write_text(content)
    assert (
        refresh_map(
            make_df(spark, schemas.DEPARTMENT_BLOCK, []),
            f"{tmp_path}/shapes.json",
            f"{tmp_path}/map",
        )
        is None
    )
    assert "No map layer" in caplog.text


def test_published_lines_match_reference_implementation(spark, odd_dataset, folder):
    data = Dataset(spark, odd_dataset)
    communes_by_code = {
        row.code: row[2:5]
        for row in sorted(data["communes"].collect())
        if row.code and row.nom
    }
    candidates_by_id = {
        row.candidate_id: row[2:]
        for row in sorted(data["candidates"].collect())
        if row.candidate_id
    }
    lines = {
        (row.file_name, row.line_no): row.line_text
        for row in data["vote_file_lines"].collect()
    }

    def as_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=",:")
        )

    for row in publish_file_votes(spark, odd_dataset, folder).collect():
        fields = parse_strict_json_object(lines.pop((row.file_name, row.line_no)))
        city_code = as_text(fields.get("city_code"))
        no_match = (None, None, None)
        lookup_values = communes_by_code.get(
            city_code, no_match
        ) + candidates_by_id.get(as_text(fields.get("candidate_id")), no_match)
        enriched_values = (
            *(value or "" for value in lookup_values[:5]),
            "autre" if lookup_values[5] is None else lookup_values[5],
        )
        assert row[4:] == enriched_values and row.msg_key == (city_code or "UNKNOWN")
        assert json_equals(
            row.msg_value, fields | dict(zip(intake.ENRICHED_FIELDS, enriched_values))
        )
        assert "\\u00e9" not in row.msg_value

    quarantined_rows = (
        FolderLog(spark, f"{folder}/raw").read(schemas.QUARANTINE_TOPIC).collect()
    )
    assert sorted(row.msg_value for row in quarantined_rows) == sorted(lines.values())
    assert all(parse_strict_json_object(text) is None for text in lines.values())


def test_incremental_import_adds_only_new_files(spark, tmp_path, candidates, run):
    inbox = tmp_path / "inbox"
    tables = VoteTables(spark, f"{tmp_path}/tables", schemas.FILE_VOTE)
    inbox.mkdir()
    valid_line = json.dumps(make_vote(city_code=1001))
    invalid_line = json.dumps(make_vote(signature_ok="true"))
    lines_df = vote_files.stream_vote_lines(spark, str(inbox))
    mixed_content = f'{valid_line}\n\n  \n{{"cut\r\n{invalid_line}\n{valid_line}'
    for name, text in (
        ("a b+é%20.jsonl", mixed_content),
        ("b.jsonl", valid_line),
        (None, ""),
    ):
        if name:
            (inbox / name).write_text(text)
        await_queries(intake.start_importer(lines_df, candidates, tables, run))

    expected_summary = [
        ("a b+é%20.jsonl", 4, 1, 1, 0, 0, 2),
        ("b.jsonl", 1, 0, 0, 0, 0, 1),
    ]
    assert_rows_equal(intake.summarize_file_imports(tables), expected_summary)
    assert_rows_equal(
        tables.valid(),
        [[make_vote(city_code="1001")[name] for name in schemas.FILE_VOTE.names]] * 3,
    )
    assert rows_of(tables.rejected(), "vote_id", "error_reason") == [
        ("v1", "INVALID_SIGNATURE")
    ]
    assert_rows_equal(tables.quarantined(), [("a b+é%20.jsonl", '{"cut')])


def test_revalidation_still_rejects_votes_with_wrong_json_type(
    spark, folder, candidates, run
):
    input_votes = [
        *(make_vote(vote_id=falsy_id) for falsy_id in (0, False, [], {})),
        make_vote(candidate_id=7),
        make_vote(candidate_id="7"),
    ]
    make_file_lines_df(spark, a=input_votes).write.parquet(f"{folder}/lines")
    tables = VoteTables(spark, f"{folder}/tables", schemas.FILE_VOTE)
    lines_df = stream_parquet(spark, f"{folder}/lines", schemas.FILE_LINE)
    await_queries(intake.start_importer(lines_df, candidates, tables, run))
    assert (
        tables.revalidate(candidates).filter("NOT old_reason <=> new_reason").isEmpty()
    )
    corrected_df = candidates.union(
        make_df(spark, schemas.CANDIDATE, [(9, "7", "Liste sept", "", "")])
    )
    assert rows_of(
        tables.revalidate(corrected_df).filter("new_reason IS NULL"),
        "vote_id",
        "candidate_id",
    ) == [("v1", "7")]
    assert tables.rejected().count() == 5


def test_ledger_file_merge_is_idempotent(spark, folder, candidates):
    ledger = VoteLedger(spark, folder)
    ledger.merge_live(
        votes(
            spark,
            make_vote(candidate_id="C02", ingestion_ts="n/a"),
            make_vote(vote_id="v2"),
        )
    )
    first_df = make_file_lines_df(
        spark, a=[make_vote(), make_vote(vote_id=3, ingestion_ts=iso_timestamp_at(5))]
    )
    second_df = make_file_lines_df(
        spark,
        b=[
            make_vote(vote_id="3", candidate_id="C03", ingestion_ts=iso_timestamp_at(4))
        ],
    )
    for lines_df in (first_df, second_df, first_df):
        ledger.merge_files(lines_df, candidates)
    expected = [
        ("v1", "C02", "both", True),
        ("v2", "C01", "live", False),
        ("3", "C03", "file", True),
    ]
    assert_rows_equal(ledger.read(), expected)


def test_backfill_applies_each_file_only_once(spark, folder, candidates, communes):
    stored_df = make_df(spark, schemas.DEPARTMENT_BLOCK, [("01", "gauche", 10)])
    files = {
        "a": [
            make_vote(department_code="99"),
            make_vote(),
            make_vote(city_code="unlisted"),
        ],
        "rejects": [make_vote(vote_id="")],
    }

    def backfill():
        return rows_of(
            backfill_departments(
                stored_df,
                make_file_lines_df(spark, **files),
                communes,
                candidates,
                folder,
            )
        )

    assert backfill() == backfill() == [("01", "gauche", 10, 2, 12)]
    files["b"] = [make_vote(city_code="2B031", candidate_id="C03")]
    assert backfill() == [("01", "gauche", 10, 2, 12), ("2B", "autre", 0, 1, 1)]
