"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from termweave.functions.naming import EDGE_TYPE_STYLES
from termweave.model import Source
from termweave.operators.bulk import LABEL_DELIMITER
from termweave.operators.keys import DuplicateKeyError
from termweave.operators.profiles import SAMPLE_CONCEPT_ID
from termweave.plans.bulk import export_bulk, import_bulk
from termweave.plans.extract import extract
from termweave.plans.ingest import ingest_download
from termweave.plans.load import clear_graph, optimize_graph_layout, load_graph
from termweave.plans.lookup import REQUEST_PATTERNS, run_lookup
from termweave.plans.migration import Migration
from termweave.plans.refresh import refresh_graph
from termweave.plans.validate import reconcile_graph, validate_graph
from termweave.queries.catalog import all_queries
from termweave.runtime.session import build_session
from termweave.schemas import InputError
from termweave.sources.csv_datasets import DEFAULT_CHUNK_SIZE
from termweave.sources.database import Database, read_database
from termweave.sources.parquet import read_source

_MAX_DISPLAY_ROWS = 50


def _read_source(spark: SparkSession, args: Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return read_source(spark, args.source, verify=True)
    properties = (
        json.loads(Path(args.jdbc_properties).read_text())
        if args.jdbc_properties
        else {}
    )
    database = Database(
        args.source, args.schema, properties, args.connections, id_ranges=args.id_ranges
    )
    return read_database(spark, database)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of tab-separated vocabulary files into typed source tables."""
    result = ingest_download(spark, args.download, args.target)
    print(
        json.dumps(
            {
                "missing_files": result.missing_files,
                "quarantined_lines": result.quarantine.count(),
            }
        )
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write the source tables as five staging CSV datasets."""
    extract(_read_source(spark, args), args.staging)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored graph with that of the staging datasets."""
    load_graph(spark, args.staging, args.graph, args.style, args.lay_out)


def _export_bulk(spark: SparkSession, args: Namespace) -> None:
    """Write the bulk import files, and print the importer's arguments for them."""
    result = export_bulk(
        spark,
        args.staging,
        args.bulk,
        args.chunk_size,
        args.id_spaces,
        args.label_delimiter,
    )
    print(*result.importer_arguments(), sep="\n")


def _import_bulk(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored graph with that of the bulk import files."""
    import_bulk(spark, args.bulk, args.graph, args.label_delimiter)


def _lay_out(spark: SparkSession, args: Namespace) -> None:
    """Check the stored graph's keys and rewrite it for fast lookups."""
    optimize_graph_layout(spark, args.graph)


def _clear(spark: SparkSession, args: Namespace) -> None:
    """Empty the stored graph."""
    clear_graph(spark, args.graph)


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Find concepts of the stored graph by id, code or the label Standard, or go one hop from a concept."""
    run_lookup(spark, args.graph, args.request, args.value).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Print the validation report of the stored graph."""
    print(
        json.dumps(
            validate_graph(spark, args.graph, args.concept_id),
            indent=2,
            ensure_ascii=False,
        )
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Count the stored graph's rows that match the source, are missing or are unexpected."""
    reconcile_graph(_read_source(spark, args), args.graph).show(truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply a folder of revisions to the stored graph."""
    feeds = read_source(spark, args.revisions, verify=True)
    changes = refresh_graph(
        _read_source(spark, args),
        feeds.concept_revision,
        feeds.relationship_revision,
        args.graph,
    )
    changes.orderBy("rel_type").show(_MAX_DISPLAY_ROWS, truncate=False)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a whole migration."""
    migration = Migration(spark, args.folder)
    if args.path == "download":
        stages = migration.from_download(args.source, args.stop_after)
    else:
        run_migration = migration.online if args.path == "online" else migration.offline
        stages = run_migration(_read_source(spark, args), args.stop_after)
    print(json.dumps({"stages_run": stages, "graph": migration.location}))


def _parse_query_parameters(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments, inferring each type from the parameter's default."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
    parsers = {
        int: int,
        date: date.fromisoformat,
        tuple: lambda value: value.split(","),
    }
    parameters = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise InputError(
                f"{query.__name__} has no parameter {name!r}; it has {', '.join(defaults) or 'none'}"
            )
        parameters[name] = parsers.get(type(defaults[name]), str)(raw_value)
    return parameters


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of source tables."""
    query = all_queries()[args.name]
    result = query(spark, args.tables, **_parse_query_parameters(query, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


_ARGUMENTS = {
    "source": {
        "help": "a folder of <table>.parquet, a jdbc: URL or, with --path download, the download"
    },
    "download": {"help": "the folder with CONCEPT.csv and the other table files"},
    "target": {"help": "the folder for the typed tables and the quarantine"},
    "staging": {"help": "the folder of the staging datasets"},
    "bulk": {"help": "the folder of the bulk datasets"},
    "graph": {"help": "the location of the stored graph"},
    "revisions": {
        "help": "a folder with concept_revision.parquet and relationship_revision.parquet"
    },
    "folder": {"help": "the folder for every stage's output"},
    "tables": {"help": "a folder of <table>.parquet"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "request": {
        "choices": list(REQUEST_PATTERNS),
        "help": "what to look up; out and in follow the edges of a concept",
    },
    "value": {"nargs": "?", "help": "the concept id or the code"},
    "--schema": {
        "default": "public",
        "help": "the database schema (default: %(default)s)",
    },
    "--jdbc-properties": {
        "metavar": "FILE",
        "help": "a JSON file of connection properties, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel connections per large table (default: %(default)s)",
    },
    "--id-ranges": {
        "action": "store_true",
        "help": "give each connection a range of ids, which an index can serve",
    },
    "--style": {
        "choices": EDGE_TYPE_STYLES,
        "default": "bulk",
        "help": "the rule for edge types (default: bulk)",
    },
    "--lay-out": {
        "action": "store_true",
        "help": "write the graph ready for fast lookups",
    },
    "--chunk-size": {
        "type": int,
        "default": DEFAULT_CHUNK_SIZE,
        "help": "records per file (default: %(default)s)",
    },
    "--id-spaces": {"action": "store_true", "help": "qualify ids by node kind"},
    "--label-delimiter": {
        "default": LABEL_DELIMITER,
        "help": "between a node's labels (default: %(default)s)",
    },
    "--concept-id": {
        "type": int,
        "default": SAMPLE_CONCEPT_ID,
        "help": "the sample concept (default: %(default)s)",
    },
    "--path": {
        "choices": ("online", "offline", "download"),
        "default": "online",
        "help": "(default: online)",
    },
    "--stop-after": {"metavar": "STAGE", "help": "pause after this stage"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}
_SOURCE_ARGUMENTS = "source --schema --jdbc-properties --connections --id-ranges"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "ingest": (_ingest, "download target"),
    "extract": (_extract, f"{_SOURCE_ARGUMENTS} staging"),
    "load": (_load, "staging graph --style --lay-out"),
    "export-bulk": (
        _export_bulk,
        "staging bulk --chunk-size --id-spaces --label-delimiter",
    ),
    "import-bulk": (_import_bulk, "bulk graph --label-delimiter"),
    "lay-out": (_lay_out, "graph"),
    "clear": (_clear, "graph"),
    "lookup": (_lookup, "graph request value"),
    "validate": (_validate, "graph --concept-id"),
    "reconcile": (_reconcile, f"{_SOURCE_ARGUMENTS} graph"),
    "refresh": (_refresh, f"{_SOURCE_ARGUMENTS} revisions graph"),
    "migrate": (_migrate, f"{_SOURCE_ARGUMENTS} folder --path --stop-after"),
    "query": (_query, "name tables --set --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(
        prog="termweave",
        description="Build, store and analyse a vocabulary graph with Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("termweave").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (InputError, DuplicateKeyError) as error:
        parser.exit(1, f"termweave: {error}\n")
