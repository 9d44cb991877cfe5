"""Command-line interface. Run with ``python -m tillhouse <command>`` or through ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.frames import aggregate_by
from tillhouse.maintenance.archive import archive_outputs
from tillhouse.maintenance.exports import EXPORTED_TABLES, changes_since
from tillhouse.maintenance.order_lines import replay_rejects, restate
from tillhouse.settings import Settings
from tillhouse.streaming import app
from tillhouse.streaming.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(message)s"
    )
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A real-time warehouse for an online shop."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, takes_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if takes_settings:
            subparser.add_argument(
                "settings", help="a TOML file with the warehouse's settings"
            )
        return subparser

    add_command("bootstrap", _bootstrap)
    add_command("run", _run).add_argument(
        "--once", action="store_true", help="stop at the present end of the inputs"
    )
    add_command("status", _status)
    add_command("replay", _replay)
    add_command("restate", _restate)
    add_command("archive", _archive)
    export = add_command("export", _export)
    export.add_argument("table", choices=EXPORTED_TABLES)
    export.add_argument("output", help="a new folder for the changes as Parquet")
    export.add_argument(
        "--since", type=int, default=0, help="the version that the last export printed"
    )
    add_command("obsolete", _obsolete)
    add_command("list", _list, takes_settings=False)
    query = add_command("query", _query, takes_settings=False)
    query.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="name",
        help="a name from the command 'list'",
    )
    query.add_argument(
        "data_dir", help="a folder with the input tables as <name>.parquet"
    )
    query.add_argument(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        metavar="key=value",
        help="the query's parameters",
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    return parser


def _bootstrap(arguments: argparse.Namespace) -> None:
    """Overwrite the dimension tables with the source snapshots."""
    _warehouse(arguments).load_dimensions()


def _run(arguments: argparse.Namespace) -> None:
    """Run the enabled streaming jobs, resuming from their checkpoints."""
    app.run(_warehouse(arguments), follow=not arguments.once)


def _status(arguments: argparse.Namespace) -> None:
    """Print the row count of each stored output."""
    _print_counts(app.row_counts(_warehouse(arguments)))


def _replay(arguments: argparse.Namespace) -> None:
    """Publish quarantined order lines that can now be enriched with the stored dimensions."""
    warehouse = _warehouse(arguments)
    outcomes_df = replay_rejects(warehouse, warehouse.whole_lookup())
    _print_counts(
        aggregate_by(
            outcomes_df,
            "IF(recovered, 'recovered', 'still rejected')",
            lines="count(*)",
        )
    )


def _restate(arguments: argparse.Namespace) -> None:
    """Re-enrich the stored order lines with the stored dimensions and count the changed values."""
    warehouse = _warehouse(arguments)
    _print_counts(
        aggregate_by(
            restate(warehouse.lines, warehouse.whole_lookup()),
            "field",
            values="count(*)",
        )
    )


def _archive(arguments: argparse.Namespace) -> None:
    """Compact new JSON batches from the detail outputs into typed tables partitioned by day."""
    archive_outputs(_warehouse(arguments))


def _export(arguments: argparse.Namespace) -> None:
    """Export a keyed table's upserts and deletes since a given version and print the latest exported version."""
    changes_df, version = changes_since(
        _warehouse(arguments), arguments.table, arguments.since
    )
    changes_df.write.parquet(arguments.output)
    print(version)


def _obsolete(arguments: argparse.Namespace) -> None:
    """List the folders that can be deleted once in-flight reads have finished."""
    for folder in _warehouse(arguments).obsolete_folders():
        print(folder)


def _list(_arguments: argparse.Namespace) -> None:
    """List the queries with their parameters."""
    for name, query in catalog.queries().items():
        parameters = list(inspect.signature(query).parameters.values())[2:]
        print(
            name, *(f"{param.name}={json.dumps(param.default)}" for param in parameters)
        )
        print(f"    {inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a query against a folder of input tables."""
    result_df = catalog.queries()[arguments.name](
        _get_spark_session(), arguments.data_dir, **dict(arguments.parameters)
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _print_counts(counts_df: DataFrame) -> None:
    for name, count in sorted(counts_df.collect()):
        print(f"{name:24}{count:>16,}")


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``key=value``, decoding the value as JSON and falling back to the raw string."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, not {text!r}")
    try:
        return key, json.loads(value)
    except json.JSONDecodeError:
        return key, value


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    settings = Settings.from_file(arguments.settings)
    return Warehouse(_get_spark_session(), settings)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tillhouse").getOrCreate()
