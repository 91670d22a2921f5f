"""Nightly pipeline that runs every daily job for one local day."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from martforge.functions.numbers import total
from martforge.marts import compliments, sales, tax
from martforge.marts.layers import Fact, Rollup
from martforge.periods import TimeWindow
from martforge.plans.config import Config
from martforge.plans.history import LoadHistory
from martforge.plans.mart_loads import load_fact, roll_up
from martforge.session import run_concurrently

log = logging.getLogger(__name__)


class _Job(NamedTuple):
    name: str
    load: Callable[[], DataFrame]
    amount_column: str | None


def run_nightly(config: Config, day: date) -> DataFrame:
    """Load ``day`` into every target, and return each target's row count and the total of its main measure.

    Facts and replicas read from the day's midnight to the next, both inclusive; rollups aggregate only the
    day itself and run after their fact. A failed job fails the run once its retries are exhausted, without
    blocking independent jobs. Every attempt is recorded in the load history, and the run is safe to repeat.
    """
    source = config.source
    warehouse = config.warehouse
    window = TimeWindow.of_days(day)

    def build_fact_job(layer: Fact, amount_column: str) -> _Job:
        load = partial(
            load_fact, layer, source, warehouse, window, key=config.keys.get(layer.job)
        )
        return _Job(layer.job, load, layer.prefix + amount_column)

    def build_rollup_job(layer: Rollup, amount_column: str) -> _Job:
        def load() -> DataFrame:
            roll_up(layer, warehouse, [day])
            return warehouse.read(layer)

        return _Job(layer.job, load, layer.prefix + amount_column)

    job_chains = [
        [
            build_fact_job(sales.FACT, "sales_value"),
            build_rollup_job(sales.HOURLY, "sales_value"),
            build_rollup_job(sales.DAILY, "sales_value"),
        ],
        [
            build_fact_job(tax.FACT, "tax_value"),
            build_rollup_job(tax.DAILY, "tax_value"),
        ],
        [build_fact_job(compliments.FACT, "value")],
        *([job] for job in _replica_jobs(config, window)),
    ]
    history = LoadHistory(warehouse)

    def run_chain(jobs: Sequence[_Job]) -> DataFrame:
        return reduce(
            DataFrame.union,
            [
                _summarise_target(job, _run_with_retries(job, [day], config, history))
                for job in jobs
            ],
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark, [partial(run_chain, jobs) for jobs in job_chains]
        ),
    )


def run_replicas(
    config: Config, first: date | None = None, last: date | None = None
) -> dict[str, DataFrame]:
    """Run every replica task from midnight on ``first`` to midnight on ``last``; return the targets by task name.

    A failed task leaves its target unchanged. If its retries are exhausted, it fails the run after the others finish.
    """
    jobs = _replica_jobs(config, TimeWindow.between_midnights(first, last))
    history = LoadHistory(config.warehouse)
    job_runners = [partial(_run_with_retries, job, [], config, history) for job in jobs]
    return {
        job.name: target_df
        for job, target_df in zip(
            jobs, run_concurrently(config.warehouse.spark, job_runners), strict=True
        )
    }


def _replica_jobs(config: Config, window: TimeWindow) -> list[_Job]:
    tasks = config.replica_tasks
    return [
        _Job(
            task.name,
            partial(task.run, config.source, config.warehouse, window),
            task.amount,
        )
        for task in tasks
    ]


def _run_with_retries(
    job: _Job, days: Sequence[date], config: Config, history: LoadHistory
) -> DataFrame:
    for _ in range(config.retries):
        try:
            with history.attempt(job.name, days):
                return job.load()
        except Exception:
            log.exception(
                "%s failed; retrying in %s s", job.name, config.retry_delay_seconds
            )
            time.sleep(config.retry_delay_seconds)
    with history.attempt(job.name, days):
        return job.load()


def _summarise_target(job: _Job, target_df: DataFrame) -> DataFrame:
    total_amount = total(job.amount_column or lit(0)).alias("amount")
    return target_df.agg(
        lit(job.name).alias("job"), count("*").alias("row_count"), total_amount
    )
