"""The end-to-end pipeline: raw log, validator, four counts, changelogs, loader and serving tables."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.core.session import run_concurrently
from tallyhall.operators.counts import BY_CANDIDATE, BY_REASON, SERVED_COUNTS
from tallyhall.operators.updates import LOADED_TOPICS
from tallyhall.schemas import RAW_TOPIC
from tallyhall.sources.logs import FolderLog, MessageLog
from tallyhall.sources.progress import Backlog, Progress
from tallyhall.sources.serving import ServingStore
from tallyhall.streaming.counters import CountStore, stream_count_input, start_counts
from tallyhall.streaming.loader import start_loader
from tallyhall.streaming.runtime import Run, await_queries
from tallyhall.streaming.validator import start_validator

VALIDATOR, LOADER = "validator", "loader"


class CountMismatchError(RuntimeError):
    """Raised when the valid and rejected vote counts do not reconcile with the raw message count."""


class NightOutputs:
    """The logs and tables that the pipeline writes under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.validated = FolderLog(spark, f"{folder}/validated")
        self.counts = CountStore(spark, f"{folder}/counts")
        self.changelog = FolderLog(spark, f"{folder}/changelog")
        self.serving = ServingStore(spark, f"{folder}/serving")


def get_pipeline_backlogs(
    raw: MessageLog,
    outputs: NightOutputs,
    checkpoint: str,
    raw_topics: tuple[str, ...] = (RAW_TOPIC,),
) -> dict[str, Backlog]:
    """Return the backlogs of the validator, each count and the loader, keyed by name.

    Only checkpoints, file listings and unprocessed messages are read, so another application can call this
    while the pipeline is running or after a stage has failed. Stages are checked from upstream to
    downstream so that no in-flight message is missed.
    """

    def get_backlog(log: MessageLog, query_name: str, *topics: str) -> Backlog:
        return log.backlog(Progress(raw.spark, f"{checkpoint}/{query_name}"), *topics)

    backlog_tasks = (
        partial(get_backlog, outputs.validated, f"counts/{spec.name}", spec.input_topic)
        for spec in SERVED_COUNTS
    )
    return {
        VALIDATOR: get_backlog(raw, VALIDATOR, *raw_topics),
        **dict(
            zip(
                (spec.name for spec in SERVED_COUNTS),
                run_concurrently(raw.spark, backlog_tasks),
            )
        ),
        LOADER: get_backlog(outputs.changelog, LOADER, *LOADED_TOPICS),
    }


class ElectionNight:
    """Runs the validate, count and load stages between a raw log and the serving tables.

    When recreated with the same outputs and ``checkpoint`` directory, the pipeline resumes without
    losing or double-counting messages.
    """

    def __init__(
        self,
        raw: MessageLog,
        candidates: DataFrame,
        outputs: NightOutputs,
        checkpoint: str,
        raw_topics: tuple[str, ...] = (RAW_TOPIC,),
    ):
        self.outputs = outputs
        self.stages = (self._validate, self._count, self._load)
        self._raw = raw
        self._raw_topics = raw_topics
        self._candidates = candidates
        self._checkpoint = checkpoint

    def raw_messages(self) -> DataFrame:
        """Read all raw messages received so far."""
        return self._raw.read(*self._raw_topics)

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start all stages concurrently with the given trigger interval."""
        return [query for start_stage in self.stages for query in start_stage(interval)]

    def backlogs(self) -> dict[str, Backlog]:
        """Return the backlog of each query in this pipeline. See ``get_pipeline_backlogs``."""
        return get_pipeline_backlogs(
            self._raw, self.outputs, self._checkpoint, self._raw_topics
        )

    def catch_up(self) -> None:
        """Process all available messages through every stage, then reconcile the counts."""
        raw_count = self.raw_messages().count()
        for start_stage in self.stages:
            await_queries(*start_stage())
        self._require_balance(at_least=raw_count)
        self.outputs.serving.settle()

    def keep_running(self, interval: str, check_interval_seconds: float = 60) -> None:
        """Run all stages until one fails or is stopped, calling ``check_balance`` periodically."""
        last_check_time = time.monotonic()

        def check_if_due() -> None:
            nonlocal last_check_time
            if time.monotonic() - last_check_time >= check_interval_seconds:
                self.check_balance()
                last_check_time = time.monotonic()

        await_queries(*self.start(interval), meanwhile=check_if_due)

    def check_balance(self) -> None:
        """Raise unless valid plus rejected votes equals the raw message count, allowing for in-flight messages."""
        raw_count = self.raw_messages().count()
        backlogs = self.backlogs()
        in_flight_count = sum(
            backlogs[name].messages
            for name in (VALIDATOR, BY_CANDIDATE.name, BY_REASON.name)
        )
        self._require_balance(at_least=raw_count - in_flight_count)

    def _require_balance(self, at_least: int) -> None:
        valid_count, rejected_count, _ = self.outputs.counts.rejection_kpis().first()
        if valid_count + rejected_count == at_least:
            return
        # More messages may have arrived and been counted in the meantime.
        raw_count = self.raw_messages().count()
        if not at_least < valid_count + rejected_count <= raw_count:
            raise CountMismatchError(
                f"{raw_count} raw messages, but {valid_count} valid and {rejected_count} rejected"
            )

    def _validate(self, interval: str | None = None) -> list[StreamingQuery]:
        run = Run(f"{self._checkpoint}/{VALIDATOR}", interval)
        raw_df = self._raw.stream(*self._raw_topics)
        return [start_validator(raw_df, self._candidates, self.outputs.validated, run)]

    def _count(self, interval: str | None = None) -> list[StreamingQuery]:
        run = Run(f"{self._checkpoint}/counts", interval)
        outputs = self.outputs
        return start_counts(
            stream_count_input(outputs.validated),
            outputs.counts,
            outputs.changelog,
            run,
            SERVED_COUNTS,
        )

    def _load(self, interval: str | None = None) -> list[StreamingQuery]:
        run = Run(f"{self._checkpoint}/{LOADER}", interval)
        outputs = self.outputs
        return [
            start_loader(outputs.changelog.stream(*LOADED_TOPICS), outputs.serving, run)
        ]
