"""Run the stages of a refresh in order, with retries and a run log for resuming.

Scheduling is left to the caller.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import timedelta
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators.frames import create_local_dataframe
from rosterlake.schemas import LONG, TEXT, build_schema
from rosterlake.storage.folders import Folder

log = logging.getLogger(__name__)

Counts = dict[str, int]
Stages = Mapping[str, Callable[[], Counts]]

OK, FAILED = "ok", "failed"


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed stage and the delay between attempts."""

    times: int = 1
    delay: timedelta = timedelta(minutes=2)


RETRY_ONCE = RetryPolicy()
NO_RETRY = RetryPolicy(times=0)


@dataclass(frozen=True)
class StageAttempt:
    """A single attempt to run a stage. A failed attempt has an `error` and no `counts`."""

    run_no: int
    stage: str
    attempt: int
    status: str
    counts: Counts | None = None
    error: str | None = None


class StageFailedError(RuntimeError):
    """Raised when a stage fails on its final attempt. Downstream stages are not run."""


class RunLog:
    """Log of a refresh's stage attempts, each persisted as a small JSON file to survive restarts."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._folder = Folder(spark, uri)

    def attempts(self) -> list[StageAttempt]:
        """Return all recorded attempts, oldest first."""
        return [
            StageAttempt(**json.loads(self._folder.read_text(filename)))
            for filename in self._folder.names()
        ]

    def record(self, attempt: StageAttempt) -> None:
        """Append an attempt to the log."""
        self._folder.add_file(
            f"{len(self._folder.names()):06d}.json", json.dumps(asdict(attempt))
        )

    def read(self) -> DataFrame:
        """Return the attempts as a DataFrame."""
        schema = (
            "run_no int, stage string, attempt int, status string,"
            " counts map<string, long>, error string"
        )
        return self._spark.read.schema(schema).json(self._folder.uri)


def run_stages(
    stages: Stages, run_log: RunLog, retry: RetryPolicy = NO_RETRY
) -> Counts:
    """Run the stages in order and return their merged counts.

    If the last logged refresh is incomplete, its completed stages are skipped. Otherwise, all
    stages run again. Every stage must be idempotent, overwriting its output so that it is safe
    to rerun.
    """
    history = run_log.attempts()
    run_no = history[-1].run_no + 1 if history else 1
    completed: dict[str, Counts] = {}
    for attempt in history:
        if attempt.status == OK:
            completed[attempt.stage] = attempt.counts
        if completed.keys() >= stages.keys():
            completed = {}

    for name, stage in stages.items():
        if name in completed:
            log.info("skipping stage %s, which an earlier run finished", name)
        else:
            completed[name] = _run_stage(name, stage, run_no, run_log, retry)
    return {
        metric: value
        for counts in completed.values()
        for metric, value in counts.items()
    }


def counts_to_df(spark: SparkSession, counts: Counts) -> DataFrame:
    """Convert counts to a DataFrame with `stage` and `n_rows` columns."""
    return create_local_dataframe(
        spark, counts.items(), build_schema(stage=TEXT, n_rows=LONG)
    )


def _run_stage(
    name: str,
    stage: Callable[[], Counts],
    run_no: int,
    run_log: RunLog,
    retry: RetryPolicy,
) -> Counts:
    attempt = 1
    while True:
        try:
            counts = stage()
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
            run_log.record(StageAttempt(run_no, name, attempt, FAILED, error=summary))
            if attempt > retry.times:
                raise StageFailedError(
                    f"stage {name} failed on attempt {attempt}"
                ) from error
            log.warning("stage %s failed; trying again in %s", name, retry.delay)
            sleep(retry.delay.total_seconds())
            attempt += 1
        else:
            run_log.record(StageAttempt(run_no, name, attempt, OK, counts))
            log.info("stage %s finished: %s", name, counts)
            return counts
