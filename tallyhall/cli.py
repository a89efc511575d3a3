"""The command line: each stage on its own, the whole chain, and the ready-made plans."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallyhall import schemas
from tallyhall.core.session import build_session
from tallyhall.core.storage import scratch_folder
from tallyhall.core.tables import BatchFolder
from tallyhall.operators import browsing, reports
from tallyhall.operators.counts import BY_DEPARTMENT_BLOCK, SERVED_COUNTS
from tallyhall.operators.updates import LOADED_TOPICS
from tallyhall.plans.catalog import discover_plans
from tallyhall.sources import list_files, serving
from tallyhall.sources.dashboard import refresh_map, refresh_report
from tallyhall.sources.logs import open_log
from tallyhall.sources.serving import ServingStore
from tallyhall.sources.vote_files import stream_vote_lines
from tallyhall.sources.vote_tables import VoteTables
from tallyhall.streaming import freshness, intake
from tallyhall.streaming.counters import CountStore, stream_count_input, start_counts
from tallyhall.streaming.election_night import (
    ElectionNight,
    NightOutputs,
    get_pipeline_backlogs,
)
from tallyhall.streaming.follow import tail_updates
from tallyhall.streaming.loader import start_loader
from tallyhall.streaming.runtime import Run, await_queries
from tallyhall.streaming.validator import start_validator

Options = argparse.Namespace

_LOG_LOCATION_HELP = "a folder or kafka://host:port"
_HELP = {
    "inbox": "folder in which JSON Lines vote files arrive",
    "candidates": "candidate list, as a CSV file, a .parquet table or a folder of imported lists",
    "communes": "commune register, as a JSON file, a .parquet table or a folder of imported lists",
    "lists": "folder of the imported candidate list and commune register",
    "sample-communes": "commune file to use if the full one is absent",
    "shapes": "GeoJSON file of department outlines, to write a styled map layer as well",
    "raw": f"log of raw votes: {_LOG_LOCATION_HELP}",
    "validated": f"log of valid and rejected votes: {_LOG_LOCATION_HELP}",
    "changelog": f"log of count updates: {_LOG_LOCATION_HELP}",
    "tables": "folder of the valid, rejected and quarantine tables",
    "counts": "folder of the count tables",
    "serving": "folder of the serving tables",
    "report": "folder of the report",
    "output": "folder for all logs and tables of the chain",
    "checkpoint": "folder of saved progress; reuse it to resume, or take a new one to replay",
    "interval": "keep running and look for input this often, e.g. '5 seconds'; default: catch up and end",
    "ignore-keys": "never look for a missing city or candidate in the message key",
    "by": "what the key names",
    "key": "a city code, candidate id or department code",
    "limit": "how many rows to show",
    "topic": "the changelog to follow",
    "data": "folder with one <table>.parquet per table",
    "work-dir": "folder for the plan's outputs and progress; default: a new one in spark.checkpoint.dir",
    "save": "new folder to write the result to as Parquet; default: print its first rows",
}
_LOOKUP_CHOICES = schemas.Serving("city", "candidate", "department")
_ARGUMENT_KWARGS = {
    "ignore-keys": {"action": "store_true"},
    "by": {"choices": _LOOKUP_CHOICES},
    "limit": {"type": int},
    "topic": {"default": BY_DEPARTMENT_BLOCK.topic},
}


def import_lists(spark: SparkSession, options: Options) -> None:
    """Import the candidate file and the commune file as the tables that other commands can read."""
    _print_metrics(
        {
            "imported": list_files.LookupStore(spark, options.lists).import_files(
                options.candidates, options.communes
            )
        }
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Enrich the votes in files and send them to the raw log."""
    lines = stream_vote_lines(spark, options.inbox)
    log = open_log(spark, options.raw)
    lists = _read_communes(spark, options), _candidates(spark, options)
    _print_metrics(
        await_queries(
            intake.start_publisher(lines, *lists, log, _build_run_config(options))
        )
    )


def import_files(spark: SparkSession, options: Options) -> None:
    """Validate the votes in files straight into tables, and account for each file in ``_account``."""
    lines = stream_vote_lines(spark, options.inbox)
    tables = VoteTables(spark, options.tables, schemas.FILE_VOTE)
    await_queries(
        intake.start_importer(
            lines, _candidates(spark, options), tables, _build_run_config(options)
        )
    )
    account = intake.summarize_file_imports(tables)
    saved = BatchFolder(spark, f"{options.tables}/_account").publish(
        account.write.parquet
    )
    _print_rows(spark.read.schema(account.schema).parquet(saved).orderBy("file_name"))


def revalidate(spark: SparkSession, options: Options) -> None:
    """Check imported rejects against a corrected candidate list, and release those that pass."""
    checked = VoteTables(spark, options.tables, schemas.FILE_VOTE).revalidate(
        _candidates(spark, options)
    )
    _print_rows(checked.groupBy("old_reason", "new_reason").count())


def validate(spark: SparkSession, options: Options) -> None:
    """Route raw votes to the valid and the rejected topic."""
    raw = open_log(spark, options.raw).stream(schemas.RAW_TOPIC)
    output = open_log(spark, options.validated)
    _print_metrics(
        await_queries(
            start_validator(
                raw, _candidates(spark, options), output, _build_run_config(options)
            )
        )
    )


def count(spark: SparkSession, options: Options) -> None:
    """Keep the four counts and publish their changes."""
    votes = stream_count_input(open_log(spark, options.validated))
    store = CountStore(spark, options.counts)
    await_queries(
        *start_counts(
            votes,
            store,
            open_log(spark, options.changelog),
            _build_run_config(options),
            SERVED_COUNTS,
        )
    )
    _print_metrics(store.rejection_kpis().first().asDict())


def load(spark: SparkSession, options: Options) -> None:
    """Upsert count updates into the serving tables."""
    changelog = open_log(spark, options.changelog).stream(*LOADED_TOPICS)
    store = ServingStore(spark, options.serving)
    _print_metrics(
        await_queries(
            start_loader(
                changelog,
                store,
                _build_run_config(options),
                recover_keys=not options.ignore_keys,
            )
        )
    )
    store.settle()


def look_up(spark: SparkSession, options: Options) -> None:
    """Show the loaded counts of one city, candidate or department."""
    which = _LOOKUP_CHOICES.index(options.by)
    table = ServingStore(spark, options.serving).read()[which]
    _print_rows(
        browsing.lookup_by_key(
            table, serving.TABLE_LAYOUTS[which], options.key, options.limit
        ).orderBy("place")
    )


def preview(spark: SparkSession, options: Options) -> None:
    """Show the row count and the first rows of each loaded serving table."""
    for name, table, layout in zip(
        serving.TABLE_NAMES,
        ServingStore(spark, options.serving).read(),
        serving.TABLE_LAYOUTS,
    ):
        _print_rows(
            browsing.preview(name, table, layout, options.limit).orderBy("place")
        )


def follow(spark: SparkSession, options: Options) -> None:
    """Show the first updates of a changelog. With an interval, wait until there are enough."""
    changelog = open_log(spark, options.changelog).stream(options.topic)
    with scratch_folder(spark, "follow") as scratch:
        own_run = Run(f"{scratch}/progress", options.interval)
        seen = tail_updates(
            changelog, options.limit, BatchFolder(spark, f"{scratch}/seen"), own_run
        )
        _print_rows(seen.orderBy("seq_no"))


def report(spark: SparkSession, options: Options) -> None:
    """Refresh the dashboard's panels from the serving tables, and its header from the count tables."""
    tables = ServingStore(spark, options.serving).read()
    candidates = _candidates(spark, options, required=False)
    communes = _read_communes(spark, options, required=False)
    header = options.counts and CountStore(spark, options.counts).header_panels(
        tables.candidate_city, candidates
    )
    panels = refresh_report(
        tables, candidates, communes, f"{options.report}/panels", header
    )
    if options.shapes and not panels.isEmpty():
        _print_metrics(
            {
                "map_layer": refresh_map(
                    tables.department_block, options.shapes, f"{options.report}/map"
                )
            }
        )
    _print_rows(panels.groupBy("panel").count().orderBy("panel"))


def run(spark: SparkSession, options: Options) -> None:
    """Run validator, counts and loader together, from the raw log to the serving tables."""
    outputs = NightOutputs(spark, options.output)
    raw = open_log(spark, options.raw)
    night = ElectionNight(raw, _candidates(spark, options), outputs, options.checkpoint)
    if options.interval:
        night.keep_running(options.interval)
    else:
        night.catch_up()
    _print_rows(
        reports.leading_block_summary(outputs.serving.read().department_block).orderBy(
            "Dept"
        )
    )


def monitor(spark: SparkSession, options: Options) -> None:
    """Take a reading of how far the chain that ``run`` keeps in these folders trails the raw log."""
    backlogs = get_pipeline_backlogs(
        open_log(spark, options.raw),
        NightOutputs(spark, options.output),
        options.checkpoint,
    )
    _print_rows(
        freshness.record_freshness(
            backlogs, BatchFolder(spark, f"{options.output}/freshness")
        )
    )


def plan(spark: SparkSession, options: Options) -> None:
    """Run one of the ready-made plans over a dataset."""
    chosen = discover_plans()[options.name]
    keeps_work = "work_dir" in inspect.signature(chosen).parameters
    result = chosen(
        spark, options.data, **({"work_dir": options.work_dir} if keeps_work else {})
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="tallyhall", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable, required: str, optional: str = "", **details
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, **details
        )
        command.set_defaults(action=action)
        for option in (*required.split(), *optional.split()):
            is_required = option in required.split()
            command.add_argument(
                f"--{option}",
                required=is_required,
                help=_HELP[option],
                **_ARGUMENT_KWARGS.get(option, {}),
            )
        return command

    add(import_lists, "candidates communes lists")
    add(publish, "inbox candidates communes raw checkpoint", "sample-communes interval")
    add(import_files, "inbox candidates tables checkpoint", "interval")
    add(revalidate, "candidates tables")
    add(validate, "raw candidates validated checkpoint", "interval")
    add(count, "validated counts changelog checkpoint", "interval")
    add(load, "changelog serving checkpoint", "interval ignore-keys")
    add(look_up, "serving by key", "limit").set_defaults(limit=50)
    add(preview, "serving", "limit").set_defaults(limit=20)
    add(follow, "changelog", "topic limit interval").set_defaults(limit=10)
    add(report, "serving candidates communes report", "counts sample-communes shapes")
    add(run, "raw candidates output checkpoint", "interval")
    add(monitor, "raw output checkpoint")

    plans = discover_plans()
    listing = "\n".join(
        f"  {name}\n      {plan.__doc__.splitlines()[0]}"
        for name, plan in plans.items()
    )
    as_written = argparse.RawDescriptionHelpFormatter
    planner = add(
        plan,
        "data",
        "work-dir save",
        epilog=f"plans:\n{listing}",
        formatter_class=as_written,
    )
    planner.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans listed below"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhall").setLevel(logging.INFO)
    options.action(build_session(), options)


def _build_run_config(options: Options) -> Run:
    return Run(options.checkpoint, options.interval)


def _candidates(
    spark: SparkSession, options: Options, required: bool = True
) -> DataFrame:
    if options.candidates.endswith(".parquet"):
        return spark.read.schema(schemas.CANDIDATE).parquet(options.candidates)
    if (imported := list_files.LookupStore(spark, options.candidates)).exists():
        return imported.candidates()
    return list_files.read_candidates(spark, options.candidates, required)


def _read_communes(
    spark: SparkSession, options: Options, required: bool = True
) -> DataFrame:
    if options.communes.endswith(".parquet"):
        return spark.read.schema(schemas.COMMUNE).parquet(options.communes)
    if (imported := list_files.LookupStore(spark, options.communes)).exists():
        return imported.communes()
    return list_files.read_communes(
        spark, options.communes, options.sample_communes, required
    )


def _print_rows(rows: DataFrame) -> None:
    """Print all rows, fetching them a partition at a time."""
    for row in chain([rows.columns], rows.toLocalIterator()):
        print("", *("NULL" if value is None else value for value in row), "", sep="|")


def _print_metrics(figures: dict) -> None:
    print(
        " ".join(f"{name}={value}" for name, value in figures.items()) or "nothing new"
    )
