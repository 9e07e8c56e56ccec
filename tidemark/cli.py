"""Command-line interface: ``python -m tidemark --store FOLDER <command> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from importlib import import_module

from pyspark.sql import SparkSession

from tidemark.jobs import deployment, ingest, layers, publish
from tidemark.presets.reports import REPORT_CSV
from tidemark.runtime import build_session
from tidemark.sources.csv import CsvFormat
from tidemark.sources.landing import stream_files
from tidemark.sources.store import Store
from tidemark.streaming.ingest import file_ingest
from tidemark.streaming.sink import catch_up

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    store = Store(
        SparkSession.getActiveSession() or build_session(master=options.master),
        options.store,
    )
    options.command(store, options)


def set_up(store: Store, options: argparse.Namespace) -> None:
    """Replace the report tables with empty ones."""
    ingest.reset_report_tables(store)


def load_layers(store: Store, options: argparse.Namespace) -> None:
    """Load the footprints and the districts from GeoJSON files."""
    layers.load_base_layers(
        store,
        options.footprints,
        options.districts,
        options.refresh,
        options.max_records,
    )


def merge_release(store: Store, options: argparse.Namespace) -> None:
    """Merge an incremental release into the stored footprints."""
    changes_df = layers.merge_footprint_release(store, options.footprints)
    log.info(
        "Changed footprints: %s", dict(changes_df.groupBy("outcome").count().collect())
    )


def load_reports(store: Store, options: argparse.Namespace) -> None:
    """Validate CSV files and append them to the report tables."""
    loader_kwargs = {
        "csv": _build_csv_format(options),
        "on_unknown": options.on_unknown,
    }
    with _fail_on_rejected_files(store):
        if options.once:
            ingest.ResumableReportLoader(store, **loader_kwargs).run(options.reports)
        else:
            ingest.ReportLoader(store, **loader_kwargs).load_files(options.reports)


def watch(store: Store, options: argparse.Namespace) -> None:
    """Ingest each CSV file in a landing folder exactly once."""
    loader = ingest.ReportLoader(
        store,
        csv=_build_csv_format(options),
        on_unknown=options.on_unknown,
        keep_file_id=True,
    )
    writer = file_ingest(loader, stream_files(store.spark, options.folder))
    with _fail_on_rejected_files(store):
        if options.every:
            writer.trigger(processingTime=options.every).start().awaitTermination()
        else:
            catch_up(writer)


def publish_geojson(store: Store, options: argparse.Namespace) -> None:
    """Write the report export and the district counts."""
    publish.publish_outputs(store, options.output, options.feature_lines)


def deploy(store: Store, options: argparse.Namespace) -> None:
    """Reset the report tables, load the layers and reports, and publish the outputs."""
    paths = options.footprints, options.districts, options.reports, options.output
    with _fail_on_rejected_files(store):
        deployment.deploy(
            store,
            *paths,
            options.on_unknown,
            _build_csv_format(options),
            options.feature_lines,
        )


def run_plan(store: Store, options: argparse.Namespace) -> None:
    """Run a predefined plan on a folder of tables and save the result to a table named after the plan."""
    module, _, name = options.name.partition(".")
    plan = getattr(import_module(f"tidemark.plans.{module}"), name)
    store[name].replace(plan(store.spark, options.tables))
    store[name].read().show()


def status(store: Store, options: argparse.Namespace) -> None:
    """Print the row count of every table."""
    for name, row_count in store.row_counts().items():
        print(f"{name}\t{row_count}")


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    separator = "\t" if options.separator in ("tab", r"\t") else options.separator
    return replace(REPORT_CSV, separator=separator, header=not options.no_header)


@contextmanager
def _fail_on_rejected_files(store: Store) -> Iterator[None]:
    """Let the load finish, then exit with a non-zero status if it rejected any files."""

    def count_rejected_files() -> int:
        return store[ingest.REJECTED_FILES].read_or_empty("path string").count()

    initial_count = count_rejected_files()
    yield
    if n_rejected := count_rejected_files() - initial_count:
        raise SystemExit(
            f"{n_rejected} files were refused (see {ingest.REJECTED_FILES}); the others were loaded."
        )


_OPTIONS = {
    "footprints": {
        "nargs": "+",
        "required": True,
        "metavar": "PATH",
        "help": "GeoJSON files, folders or globs",
    },
    "districts": {
        "nargs": "+",
        "required": True,
        "metavar": "PATH",
        "help": "GeoJSON files, folders or globs",
    },
    "reports": {
        "nargs": "+",
        "required": True,
        "metavar": "PATH",
        "help": "CSV or .csv.gz files, folders or globs",
    },
    "folder": {"required": True, "help": "the folder in which CSV files land"},
    "output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the two GeoJSON files go",
    },
    "name": {
        "required": True,
        "help": "a function of tidemark.plans, e.g. floods.flood_zones",
    },
    "tables": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the input tables, one <table>.parquet each",
    },
    "on-unknown": {
        "choices": ["quarantine", "drop"],
        "default": "quarantine",
        "help": "for rows with a null verdict",
    },
    "max-records": {
        "type": int,
        "help": "load only this many footprints, for a trial; otherwise all",
    },
    "separator": {
        "default": ",",
        "help": "the character between the fields of the CSV files, or 'tab'",
    },
    "no-header": {
        "action": "store_true",
        "help": "the first record of each CSV file is a report too",
    },
    "feature-lines": {
        "action": "store_true",
        "help": "write the reports as a folder of files, a feature per line",
    },
    "refresh": {
        "action": "store_true",
        "help": "replace layers that are already stored",
    },
    "once": {
        "action": "store_true",
        "help": "skip files loaded this way before, and finish an interrupted load",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep watching, e.g. '1 minute'; otherwise stop when caught up",
    },
}
_LOAD_OPTIONS = ["on-unknown", "separator", "no-header"]
_COMMANDS = {
    "set-up": (set_up, []),
    "load-layers": (load_layers, ["footprints", "districts", "max-records", "refresh"]),
    "merge-release": (merge_release, ["footprints"]),
    "ingest": (load_reports, ["reports", *_LOAD_OPTIONS, "once"]),
    "watch": (watch, ["folder", *_LOAD_OPTIONS, "every"]),
    "publish": (publish_geojson, ["output", "feature-lines"]),
    "deploy": (
        deploy,
        [
            "footprints",
            "districts",
            "reports",
            "output",
            *_LOAD_OPTIONS,
            "feature-lines",
        ],
    ),
    "plan": (run_plan, ["name", "tables"]),
    "status": (status, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tidemark", description="Load, check and publish storm damage reports."
    )
    parser.add_argument(
        "--store",
        required=True,
        metavar="FOLDER",
        help="the deployment's tables; created if missing",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless the cluster's settings name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
