"""CLI argument parsing and SparkSession setup."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rollbook.cli import commands
from rollbook.queries import QUERIES
from rollbook.schema import MEMBER_TABLE
from rollbook.sources.catalog import use_database
from rollbook.workspace import clear_workspace

_ARGUMENT_HELP = {
    "folder": "the folder of the input files",
    "initial": "the folder of CSV files that fills the table",
    "increment": "the folder of CSV files with new and changed members",
    "master": "Parquet files of the members before the first increment, one row per id",
    "increments": "Parquet files of new and changed members",
    "export": "Parquet files of all members that still exist",
    "step": "such as batch-7",
}


def _build_parser() -> ArgumentParser:
    storage_opts = ArgumentParser(add_help=False)
    storage_opts.add_argument(
        "--format", help="file format; by default Avro where deployed, else Parquet"
    )
    database_opts = ArgumentParser(add_help=False, parents=[storage_opts])
    database_opts.add_argument(
        "--database", default="default", help="created if it does not exist"
    )
    table_opts = ArgumentParser(add_help=False, parents=[database_opts])
    table_opts.add_argument(
        "--table", default=MEMBER_TABLE, help="the member table; by default %(default)s"
    )
    table_opts.add_argument(
        "--location", help="the table's folder; by default below the database's"
    )
    csv_opts = ArgumentParser(add_help=False)
    csv_opts.add_argument(
        "--by-header",
        action="store_true",
        help="find columns by each file's header, not by position",
    )
    load_opts = ArgumentParser(add_help=False, parents=[table_opts, csv_opts])
    load_opts.add_argument(
        "--step",
        help="a name under which the folder applies once; by default from its contents",
    )
    stream_opts = ArgumentParser(add_help=False, parents=[table_opts])
    stream_opts.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    stream_opts.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    stream_opts.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    parser = ArgumentParser(
        prog="rollbook", description="Member analytics and table loads on Spark."
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--keep-workspace",
        action="store_true",
        help="keep intermediate files and side outputs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, parents: list[ArgumentParser], *arg_names: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, help=_ARGUMENT_HELP[arg_name])
        return subparser

    add_command(
        "report", commands.report_on_folder, [database_opts, csv_opts], "folder"
    )
    add_command("report-table", commands.report_on_table, [table_opts])
    add_command("initial-load", commands.initial_load, [table_opts, csv_opts], "folder")
    add_command("increment", commands.increment, [load_opts], "folder")
    add_command(
        "validated-increment", commands.validated_increment, [load_opts], "folder"
    )
    add_command(
        "drifting-increment", commands.drifting_increment, [table_opts], "folder"
    )
    add_command("load", commands.load, [table_opts, csv_opts], "initial", "increment")
    add_command(
        "apply-batches", commands.apply_batches, [table_opts], "master", "increments"
    )
    add_command("history", commands.history, [table_opts])
    add_command("rollback", commands.rollback, [table_opts], "step")
    add_command("erase", commands.erase, [table_opts], "master", "increments", "export")
    add_command("migrate", commands.migrate, [table_opts])
    add_command("stream-csv", commands.stream_csv, [stream_opts, csv_opts], "folder")
    add_command("stream-report", commands.stream_report, [stream_opts], "folder")
    stream_parser = add_command(
        "stream-increments",
        commands.stream_increments,
        [stream_opts],
        "master",
        "increments",
    )
    stream_parser.add_argument(
        "--maintain", choices=commands.INCREMENT_STREAMS, default="members"
    )
    query_parser = add_command("query", commands.query, [storage_opts])
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data_dir", help="the folder of the data set")
    query_parser.add_argument("--output", help="a new folder for the whole result")
    query_parser.set_defaults(database="default")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30} {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser


def _execute(spark: SparkSession, args: Namespace) -> None:
    with use_database(spark, args.database):
        args.action(spark, args)


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a command in an existing SparkSession."""
    _execute(spark, _build_parser().parse_args(argv))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own SparkSession. The master URL and other settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("rollbook").config(
        "spark.ui.enabled", "false"
    )
    with (builder.enableHiveSupport() if args.hive else builder).getOrCreate() as spark:
        try:
            _execute(spark, args)
        finally:
            if not args.keep_workspace:
                clear_workspace(spark)
