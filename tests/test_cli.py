"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import json

import pytest

from tallyhall.cli import main
from tallyhall.sources import list_files
from tallyhall.sources.dashboard import read_report
from tallyhall.sources.serving import ServingStore
from tests.builders import message, messages, make_vote
from tests.comparing import rows_of


@pytest.fixture
def command(spark, tmp_path, candidates, communes, capsys):
    """Return a function that runs a CLI command and returns its stdout. Options default to paths under tmp_path."""
    (tmp_path / "inbox").mkdir()
    # The last line is intentionally truncated.
    lines = [
        *map(
            json.dumps,
            [
                make_vote(),
                make_vote(),
                make_vote(candidate_id="C02"),
                make_vote(candidate_id="C04"),
            ],
        ),
        '{"cut',
    ]
    (tmp_path / "inbox" / "votes.jsonl").write_text("\n".join(lines))
    triangle = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1]]]}
    feature = {"properties": {"code": "01"}, "geometry": triangle}
    (tmp_path / "shapes").write_text(json.dumps({"features": [feature]}))
    lookup_paths = {
        "candidates": list_files.write_candidates(candidates, f"{tmp_path}/candidates"),
        "communes": list_files.write_communes(communes, f"{tmp_path}/communes"),
    }

    def run_command(name, options, **overrides):
        option_values = {
            **lookup_paths,
            "checkpoint": f"{tmp_path}/progress/{name}",
            **overrides,
        }
        main(
            [
                name,
                *(
                    f"--{option}={option_values.get(option, tmp_path / option)}"
                    for option in options.split()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_individual_stages_run_from_input_files_to_report(spark, tmp_path, command):
    assert (
        command("publish", "inbox candidates communes raw checkpoint")
        == "sent=4 set_aside=1\n"
    )
    assert (
        command("validate", "raw candidates validated checkpoint")
        == "total=4 valid=3 rejected=1\n"
    )
    assert command("validate", "raw candidates validated checkpoint") == "nothing new\n"
    assert "rejection_rate=0.25" in command(
        "count", "validated counts changelog checkpoint"
    )
    assert (
        command("load", "changelog serving checkpoint")
        == "updates=4 skipped=0 writes=6\n"
    )
    assert "departments.geojson" in command(
        "report", "serving counts candidates communes report shapes"
    )

    command("report", "serving counts candidates communes report")
    report_df = read_report(spark, f"{tmp_path}/report/panels")
    assert spark.read.parquet(f"{tmp_path}/report/panels").count() == report_df.count()
    assert rows_of(report_df.filter("rate IS NOT NULL"), "item", "rate") == [
        ("rejection_rate", 0.25)
    ]
    panels = rows_of(report_df.drop("rate"))
    assert ("header", "top_candidate", "Liste du Pont", 2) in panels
    assert ("rejected", "UNKNOWN_CANDIDATE", None, 1) in panels
    assert ("total", "all", None, 3) in panels
    assert ("commune", "01001", "Bourg-Neuf", 3) in panels
    assert ("map", "01", "gauche", 2) in panels

    assert "|1|01001|" in command("look-up", "serving by key", by="city", key="01001")
    assert "|1|C02|01001|" in command(
        "look-up", "serving by key", by="candidate", key="C02"
    )
    first_block = command(
        "look-up", "serving by key limit", by="department", key="01", limit=1
    )
    assert first_block.splitlines()[1:] == ["|1|01|droite|1|"]
    assert "|votes_by_department_block|2|01|gauche|NULL|2|2|" in command(
        "preview", "serving"
    )
    follow_output = command(
        "follow", "changelog limit interval", limit=1, interval="1 second"
    )
    assert follow_output.count("DEPARTMENT_CODE_V") == 1


def test_individual_stages_and_full_pipeline_produce_same_serving_tables(
    spark, tmp_path, command, log
):
    input_votes = [
        *[make_vote(candidate_block="autre")] * 5,
        make_vote(candidate_block=""),
        make_vote(city_code="", candidate_block=""),
    ]
    log("raw").append(
        messages(
            spark, *(message(offset, value) for offset, value in enumerate(input_votes))
        )
    )
    command("import-lists", "candidates communes lists")
    command(
        "validate", "raw candidates validated checkpoint", candidates=tmp_path / "lists"
    )
    command("count", "validated counts changelog checkpoint")
    command("load", "changelog serving checkpoint")
    command("run", "raw candidates output checkpoint")
    stage_tables, pipeline_tables = (
        ServingStore(spark, f"{tmp_path}/{path}").read()
        for path in ("serving", "output/serving")
    )
    assert list(map(rows_of, stage_tables)) == list(map(rows_of, pipeline_tables))
    assert rows_of(stage_tables.department_block) == [("01", "autre", 7)]
    assert rows_of(stage_tables.city_minute, "city_code", "votes_count") == [
        ("01001", 6)
    ]


def test_monitor_reports_no_backlog_after_full_pipeline_run(tmp_path, command):
    command("publish", "inbox candidates communes raw checkpoint")
    assert "Gauche" in command("run", "raw candidates output checkpoint")
    monitor_output = command(
        "monitor", "raw output checkpoint", checkpoint=f"{tmp_path}/progress/run"
    )
    assert "|end_to_end|0|NULL|0.0|True|" in monitor_output


def test_revalidate_accepts_votes_rejected_on_import(tmp_path, command):
    assert "votes.jsonl" in command(
        "import-files", "inbox candidates tables checkpoint"
    )
    (tmp_path / "corrected.csv").write_text(
        "candidate_id,candidate_name,party,political_block\nC04,,,\n"
    )
    revalidate_output = command(
        "revalidate", "candidates tables", candidates=tmp_path / "corrected.csv"
    )
    assert "|UNKNOWN_CANDIDATE|NULL" in revalidate_output
    import_summary = command(
        "import-files", "inbox candidates tables checkpoint"
    ).replace(" ", "")
    assert "|votes.jsonl|5|1|0|0|0|4|" in import_summary


def test_import_summary_lists_every_file(spark, tmp_path, command):
    for file_no in range(30):
        (tmp_path / "inbox" / f"{file_no}.jsonl").write_text(json.dumps(make_vote()))
    assert (
        command("import-files", "inbox candidates tables checkpoint").count(".jsonl")
        == 31
    )
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("tables/_account/batch=*"))).count()
        == 31
    )


def test_runs_plan_by_name(spark, small_dataset, folder):
    main(["plan", "top_communes", "--data", small_dataset, "--save", f"{folder}/top"])
    assert spark.read.parquet(f"{folder}/top").count() == 10
