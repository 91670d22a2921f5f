"""Command-line interface for running jobs from a scheduler or a shell."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martforge.marts import compliments, sales, tax
from martforge.marts.layers import Fact, MartFamily
from martforge.periods import ALL_TIME, Grain, TimeWindow, calendar_days, local_now
from martforge.plans import mart_loads
from martforge.plans.backfill import backfill, catch_up, release_ready_months
from martforge.plans.config import Config
from martforge.plans.history import LoadHistory
from martforge.plans.nightly import run_nightly, run_replicas
from martforge.plans.publish import publish_mart
from martforge.plans.refresh import apply_arrivals, apply_correction_feed
from martforge.plans.replica import sync_replica
from martforge.plans.replica_tasks import ITEM_ATTRIBUTES
from martforge.quality.validation import check_foreign_keys, validate_headers
from martforge.session import build_session
from martforge.sinks.exports import export_table
from martforge.sources.tables import ParquetSource
from martforge.streaming.marts import stream_header_corrections, stream_headers
from martforge.streaming.runner import StreamRun

FAMILIES = {
    family.name: family for family in (sales.FAMILY, tax.FAMILY, compliments.FAMILY)
}
LAYERS = {layer.job: layer for family in FAMILIES.values() for layer in family.layers}

_MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace

_ARGUMENTS = {
    "day": {"type": date.fromisoformat, "help": "a local day, such as 2023-12-23"},
    "family": {"choices": FAMILIES},
    "mart": {"choices": LAYERS},
    "folder": {"help": "where the files go"},
    "--first": {
        "type": date.fromisoformat,
        "help": "the first day; all days if left out",
    },
    "--last": {"type": date.fromisoformat, "help": "the last day"},
    "--merchant": {"type": int, "help": "load the facts of this merchant only"},
    "--task": {"default": ITEM_ATTRIBUTES.name, "help": "the name of a replica task"},
    "--format": {"choices": ("csv", "json", "parquet"), "default": "json"},
    "--gzip": {"action": "store_true"},
    "--replace": {"action": "store_true", "help": "export over an earlier export"},
    "--table": {
        "help": "the table in the database, if it is not named like the mart's own"
    },
    "--corrections": {
        "action": "store_true",
        "help": "follow the corrections instead of the headers",
    },
    "--interval": {
        "help": "keep running, with a batch every such time; without it, stop once caught up"
    },
    "--versions-kept": {
        "type": int,
        "default": 10,
        "help": "how many versions of each table stay readable",
    },
}


def _nightly(config: Config, options: Options) -> DataFrame:
    """Run every daily job for one day."""
    return run_nightly(config, options.day)


def _load(config: Config, options: Options) -> None:
    """Load one fact or rollup. Monthly rollups are month-to-date through --first; yearly rollups use its year."""
    layer = LAYERS[options.mart]
    start_date = options.first
    days = (
        calendar_days(start_date, options.last or start_date)
        if start_date and layer.grain is Grain.DAY
        else []
    )
    with LoadHistory(config.warehouse).attempt(
        layer.job, [] if options.merchant else days
    ):
        if isinstance(layer, Fact):
            window = (
                TimeWindow.of_days(start_date, options.last) if start_date else ALL_TIME
            )
            mart_loads.load_fact(
                layer, config.source, config.warehouse, window, options.merchant
            )
        elif layer.grain is Grain.DAY:
            mart_loads.roll_up_days(layer, config.warehouse, start_date, options.last)
        elif layer.grain is Grain.MONTH:
            mart_loads.roll_up_month(layer, config.warehouse, start_date)
        else:
            mart_loads.roll_up_year(
                layer, config.warehouse, start_date and start_date.year
            )


def _backfill(config: Config, options: Options) -> DataFrame:
    """Backfill all layers of a mart family for a date range, skipping completed loads."""
    return backfill(
        FAMILIES[options.family],
        config.source,
        config.warehouse,
        options.first,
        options.last,
    )


def _catch_up(config: Config, options: Options) -> None:
    """Load a mart family's fact table for the days with no completed load."""
    catch_up(FAMILIES[options.family].fact, config.source, config.warehouse)


def _roll_up_months(config: Config, options: Options) -> None:
    """Roll up the months whose daily loads have all finished."""
    family = FAMILIES[options.family]
    history_df = LoadHistory(config.warehouse).table.read()
    for rollup in family.rollups:
        if rollup.grain is Grain.MONTH:
            release_ready_months(rollup, config.warehouse, history_df, rollup.below.job)


def _get_loaded_families(config: Config) -> list[MartFamily]:
    return [
        family
        for family in FAMILIES.values()
        if config.warehouse.mart(family.fact).is_loaded()
    ]


def _refresh(config: Config, _: Options) -> None:
    """Apply new header corrections from the source to every stored mart."""
    if families := _get_loaded_families(config):
        apply_correction_feed(
            families,
            config.source,
            config.warehouse,
            config.source.table("transaction_updates"),
        )


def _load_late_arrivals(config: Config, options: Options) -> None:
    """Update every stored mart with the headers that arrived on the given day, regardless of sale date."""
    for family in _get_loaded_families(config):
        apply_arrivals(
            family,
            config.source,
            config.warehouse,
            TimeWindow.of_days(options.day),
            rollups=[],
        )


def _replicate(config: Config, options: Options) -> None:
    """Upsert every configured table's rows from midnight on --first to midnight on --last."""
    run_replicas(config, options.first, options.last)


def _sync_replica(config: Config, options: Options) -> None:
    """Fully sync one task's replica with its source, including deletes."""
    task = {task.name: task for task in config.replica_tasks}.get(options.task)
    if task is None or task.order_by:
        raise SystemExit(
            f"{options.task} is not a configured task whose source has each key once"
        )
    sync_replica(
        task.extract.read(config.source, None),
        config.replica(task.name),
        task.key,
        local_now(),
    )


def _validate(config: Config, _: Options) -> DataFrame:
    """Quarantine invalid headers and orphaned child rows."""
    validate_headers(config.source.table("pos_transactions"), config.warehouse)
    return check_foreign_keys(config.source, config.warehouse)


def _export(config: Config, options: Options) -> DataFrame:
    """Export a stored mart as files with a schema and a manifest."""
    df = config.warehouse.read(LAYERS[options.mart])
    return export_table(
        df, options.folder, options.format, gzip=options.gzip, replace=options.replace
    ).manifest()


def _publish(config: Config, options: Options) -> None:
    """Publish the selected periods of a stored mart to the serving database."""
    if config.serving is None:
        raise SystemExit("the configuration names no serving database")
    publish_mart(
        LAYERS[options.mart],
        config.warehouse,
        config.serving,
        options.first,
        options.last,
        options.table,
    )


def _stream(config: Config, options: Options) -> None:
    """Stream incoming header or correction files into a family's marts."""
    if not isinstance(config.source, ParquetSource):
        raise SystemExit("only a source of Parquet files can be streamed")
    start_stream = stream_header_corrections if options.corrections else stream_headers
    table = "transaction_updates" if options.corrections else "pos_transactions"
    stream_run = StreamRun(
        config.warehouse.path(f"_streams/{options.family}_{table}"), options.interval
    )
    stream_df = config.source.stream(table)
    start_stream(
        FAMILIES[options.family], stream_df, config.source, config.warehouse, stream_run
    ).awaitTermination()


def _list_unused_paths(config: Config, options: Options) -> None:
    """Print the paths that recent versions of the stored tables no longer need. Nothing is removed."""
    for table in config.warehouse.stored_tables():
        for path in table.unused_paths(options.versions_kept):
            print(path)


_COMMANDS: dict[
    str, tuple[Callable[[Config, Options], DataFrame | None], Sequence[str]]
] = {
    "nightly": (_nightly, ["day"]),
    "load": (_load, ["mart", "--first", "--last", "--merchant"]),
    "backfill": (_backfill, ["family", "--first", "--last"]),
    "catch-up": (_catch_up, ["family"]),
    "release-months": (_roll_up_months, ["family"]),
    "refresh": (_refresh, []),
    "absorb-late": (_load_late_arrivals, ["day"]),
    "replicate": (_replicate, ["--first", "--last"]),
    "sync-replica": (_sync_replica, ["--task"]),
    "validate": (_validate, []),
    "export": (_export, ["mart", "folder", "--format", "--gzip", "--replace"]),
    "publish": (_publish, ["mart", "--first", "--last", "--table"]),
    "stream": (_stream, ["family", "--corrections", "--interval"]),
    "unused-paths": (_list_unused_paths, ["--versions-kept"]),
}


def parse_options(argv: Sequence[str] | None = None) -> Options:
    parser = argparse.ArgumentParser(prog="martforge", description=__doc__)
    parser.add_argument(
        "--config",
        required=True,
        help="a JSON file that names the source and the warehouse",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, first=None, last=None)
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)
    if options.last and not options.first:
        parser.error("--last needs --first")
    return options


def run(spark: SparkSession, options: Options) -> None:
    """Run the selected job and print its report, if it returns one."""
    report_df = options.job(Config.from_file(spark, options.config), options)
    if report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def main() -> None:
    options = parse_options()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martforge").setLevel(logging.INFO)
    with build_session(f"martforge {options.command}") as spark:
        run(spark, options)
