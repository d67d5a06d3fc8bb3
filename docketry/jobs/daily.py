"""Daily load: run both ingest jobs concurrently, then rebuild the marts once both have published."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docketry import storage
from docketry.frames import from_records, run_concurrently, union_all
from docketry.jobs import demand_ingest, refresh, request_ingest
from docketry.jobs.load import StagedLoad
from docketry.operators.quality import DataQualityError
from docketry.retry import Retry
from docketry.schemas import DEMANDS_SUMMARY, REPORT_PAGES
from docketry.sinks.warehouse import Warehouse
from docketry.sources.report import Report
from docketry.sources.tables import Exports, environments, read_table

PUBLISHED = "published"
REFUSED = "refused"
FAILED = "failed"
NOT_RUN = "not run"

log = logging.getLogger(__name__)


@dataclass
class Sources:
    """Inputs in a data directory. Each is read lazily, so a bad input only fails the job that uses it."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def exports(self) -> Exports:
        return Exports.read(self.spark, self.data_dir)

    @cached_property
    def report(self) -> Report:
        return Report.read(self.spark, self.data_dir)

    def environments(self) -> list[str]:
        return environments(
            *self.exports.all(), read_table(self.spark, self.data_dir, REPORT_PAGES)
        )


def run_daily_load(
    sources: Sources,
    env: str,
    warehouse: Warehouse,
    run_id: str,
    retry: Retry = Retry(),
    prefix: str | None = None,
) -> dict[str, str]:
    """Load one source system and return each job's outcome. Outcomes are also saved (see ``read_job_history``).

    The warehouse layers are first registered under ``prefix`` (see ``Warehouse.declare``), so each job's
    tables can be queried by name as soon as it publishes.

    A job is REFUSED if it fails a data quality check, and FAILED if it still raises after all retries. In both
    cases the other ingest continues and the marts are left unchanged. To resume an interrupted load, rerun it
    with the same ``run_id``: jobs already published under that id are skipped.
    """

    def run_job(job_name: str, load_fn: Callable[[], StagedLoad]) -> str:
        def run_attempt() -> str:
            if warehouse.snapshot().runs.get(job_name) == run_id:
                return PUBLISHED
            load = load_fn()
            outcome = REFUSED if load.problems else PUBLISHED
            return _record_outcome(
                warehouse,
                run_id,
                job_name,
                outcome,
                problems=load.problems,
                counters=load.counters,
            )

        try:
            return retry.run(run_attempt)
        except DataQualityError as exc:
            return _record_outcome(
                warehouse, run_id, job_name, REFUSED, problems=[str(exc)]
            )
        except Exception as exc:
            log.exception("%s of %s failed", job_name, env)
            return _record_outcome(
                warehouse, run_id, job_name, FAILED, problems=[str(exc)]
            )

    log.info("the tables are named %sraw.cases and so on", warehouse.declare(prefix))
    ingest_jobs = {
        demand_ingest.JOB: lambda: demand_ingest.ingest_demands(
            sources.exports, env, warehouse, run_id
        ),
        request_ingest.JOB: lambda: request_ingest.ingest_requests(
            sources.report, env, warehouse, run_id
        ),
    }
    outcomes = dict(
        zip(
            ingest_jobs,
            run_concurrently(
                warehouse.spark,
                lambda name: run_job(name, ingest_jobs[name]),
                ingest_jobs,
            ),
        )
    )
    if set(outcomes.values()) == {PUBLISHED}:
        outcomes[refresh.JOB] = run_job(
            refresh.JOB, lambda: refresh.rebuild_marts(warehouse, run_id)
        )
    else:
        outcomes[refresh.JOB] = _record_outcome(warehouse, run_id, refresh.JOB, NOT_RUN)
    return outcomes


def _record_outcome(
    warehouse: Warehouse, run_id: str, job_name: str, outcome: str, **details: Any
) -> str:
    now = datetime.now(timezone.utc)
    entry = {
        "run_id": run_id,
        "job": job_name,
        "outcome": outcome,
        "ended_at": now.isoformat(),
        **details,
    }
    storage.create_json(
        warehouse.spark,
        f"{warehouse.root}/history/{now:%Y%m%dT%H%M%S%f}-{job_name}.json",
        entry,
    )
    log.info(
        "%s of run %s: %s",
        job_name,
        run_id,
        "; ".join([outcome, *details.get("problems", [])]),
    )
    return outcome


def read_job_history(warehouse: Warehouse, limit: int = 30) -> list[dict[str, Any]]:
    """Return the outcome, problems and counters of the warehouse's last ``limit`` daily load jobs, oldest first."""
    spark = warehouse.spark
    history_dir = f"{warehouse.root}/history"
    return [
        storage.read_json(spark, f"{history_dir}/{name}")
        for name in storage.list_folder(spark, history_dir)[-limit:]
    ]


def run_trial(sources: Sources, env: str, warehouse: Warehouse) -> None:
    """Run a trial daily load, raising if any job FAILED. REFUSED jobs are recorded but do not raise."""
    if FAILED in run_daily_load(sources, env, warehouse, "trial").values():
        failures = [
            entry for entry in read_job_history(warehouse) if entry["outcome"] == FAILED
        ]
        raise RuntimeError(f"the daily load of {env} failed: {failures}")


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each source system's daily load in a scratch warehouse and return the published summaries."""
    sources = Sources(spark, data_dir)

    def load_env(env: str) -> DataFrame:
        warehouse = Warehouse.scratch(spark)
        run_trial(sources, env, warehouse)
        return warehouse.read(DEMANDS_SUMMARY).withColumn("source_env", lit(env))

    empty_df = from_records(spark, [], f"source_env string, {DEMANDS_SUMMARY.ddl}")
    return union_all(
        [empty_df, *run_concurrently(spark, load_env, sources.environments())]
    )
