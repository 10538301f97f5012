"""Command-line interface: ``kerbflow JOB --input FOLDER [--output FOLDER] [job options]``."""

import argparse
import inspect
import logging
import os
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbflow.adhoc import register_views
from kerbflow.catalog import Job, discover_jobs
from kerbflow.errors import ConstraintViolationError, KerbflowError
from kerbflow.jobs.audit.history import HISTORY_TABLE, disposals_as_of
from kerbflow.jobs.changes.statements import (
    TABLE_KEYS,
    Delete,
    Insert,
    Statement,
    Update,
    execute,
    get_rejected_rows,
)
from kerbflow.jobs.graphs.inference import IS_A
from kerbflow.jobs.graphs.recursive import DEFAULT_MAX_DEPTH, catalogue_walk
from kerbflow.jobs.graphs.upkeep import TransitiveClosureStore
from kerbflow.jobs.limits.rulebook import DAILY_WEIGHT_RULE, get_stored_rule, set_rule
from kerbflow.jobs.reports.plant_summary import PlantSummary, RowChanges
from kerbflow.jobs.storage.months import (
    MONTHLY_TABLE,
    execute_partitioned_statement,
    get_monthly_store,
)
from kerbflow.session import build_session
from kerbflow.sources import filesystem
from kerbflow.sources.remote import Connection
from kerbflow.sources.scratch import temporary_snapshots
from kerbflow.sources.tables import read_raw_table, read_table, read_tables
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse

PASSWORD_ENV_VAR = "KERBFLOW_JDBC_PASSWORD"

_SUMMARY_SOURCES = ("collections", "disposals", "plants")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print the first rows of its result and return the exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        with temporary_snapshots(spark):
            arguments.run(spark, arguments).show(arguments.show, truncate=60)
    except KerbflowError as error:
        print(f"kerbflow: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="kerbflow", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    sql = _add_command(subparsers, "sql", "Run one Spark SQL query over the tables.")
    sql.add_argument("query")
    sql.set_defaults(run=_run_sql)
    _add_rule_command(subparsers)
    _add_statement_commands(subparsers)
    _add_refresh_commands(subparsers)
    _add_lookup_commands(subparsers)
    for name, job in discover_jobs().items():
        command = _add_command(subparsers, name, inspect.getdoc(job))
        command.set_defaults(run=partial(_run_job, job))
        for parameter in _get_job_options(job):
            _add_option(command, parameter)
    return parser


def _add_rule_command(subparsers) -> None:
    rule = _add_command(
        subparsers, "rule", "Set or switch a stored business rule.", in_place=True
    )
    rule.add_argument("--key", default=DAILY_WEIGHT_RULE, help="default: %(default)s")
    threshold = rule.add_mutually_exclusive_group()
    threshold.add_argument(
        "--threshold", type=_decimal, help="default: as it is stored"
    )
    threshold.add_argument(
        "--no-threshold", action="store_true", help="let every weight pass"
    )
    rule.add_argument("--active", choices=["Y", "N"], help="default: as it is stored")
    rule.set_defaults(run=_run_rule)


def _add_statement_commands(subparsers) -> None:
    def add_parser(name: str, description: str) -> argparse.ArgumentParser:
        command = _add_command(subparsers, name, description, in_place=True)
        command.add_argument("table", choices=[*TABLE_KEYS, MONTHLY_TABLE])
        command.add_argument(
            "--label", help="a name under which the statement is run only once"
        )
        command.set_defaults(run=_run_statement, operation=name)
        return command

    set_kwargs = {"action": "append", "type": _assignment, "metavar": "COLUMN=SQL"}
    insert = add_parser("insert", "Insert rows into a stored table, all or none.")
    source_group = insert.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--rows", help="Parquet file or folder of the new rows")
    source_group.add_argument("--set", help="a value of one new row", **set_kwargs)
    update = add_parser(
        "update", "Update the matching rows of a stored table, all or none."
    )
    update.add_argument(
        "--set", required=True, help="a constant or an expression", **set_kwargs
    )
    update.add_argument("--where", required=True, help="SQL condition")
    delete = add_parser(
        "delete", "Delete the matching rows of a stored table, all or none."
    )
    delete.add_argument(
        "--where", required=True, help="SQL condition; it may use `referenced`"
    )


def _add_refresh_commands(subparsers) -> None:
    def add_parser(
        name: str, description: str, handler: Callable, *batch_options: str
    ) -> None:
        input_hint = "\n\nGive --input the first time, to say what it starts from."
        command = _add_command(
            subparsers, name, description + input_hint, in_place=True
        )
        command.add_argument(
            "--label", required=True, help="a name under which it is taken once"
        )
        for option in batch_options:
            command.add_argument(
                f"--{option}", metavar="PARQUET", help="a file or folder of rows"
            )
        command.set_defaults(run=handler)

    options = (
        f"{prefix}{table}" for table in _SUMMARY_SOURCES for prefix in ("", "deleted-")
    )
    add_parser(
        "refresh-summary",
        "Bring the plant summary up to changed rows.",
        _run_summary,
        *options,
    )
    description = "Bring the inferences up to changed facts (s, o)."
    add_parser("refresh-inferences", description, _run_inferences, "added", "deleted")


def _add_lookup_commands(subparsers) -> None:
    as_of = _add_command(
        subparsers, "as-of", "Show the disposals at a time, from their history."
    )
    as_of.add_argument(
        "moment", type=datetime.fromisoformat, help="as in 2024-06-01T12:00"
    )
    as_of.set_defaults(run=_run_as_of)
    walk = _add_command(
        subparsers, "walk", "List the catalogue's paths from some nodes."
    )
    walk.add_argument("nodes", nargs="+")
    walk.add_argument(
        "--upward", action="store_true", help="go to parents, not to children"
    )
    walk.add_argument(
        "--max-depth", type=int, default=DEFAULT_MAX_DEPTH, help="fail beyond this"
    )
    walk.set_defaults(run=_run_walk)


def _add_command(
    subparsers, name: str, description: str, *, in_place: bool = False
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "--input",
        action="append",
        default=[],
        required=not in_place,
        help="folder of input tables; if repeated, the first that holds a table supplies it",
    )
    command.add_argument(
        "--output", required=in_place, help="folder for the tables that it stores"
    )
    command.add_argument("--master", help="Spark master, unless spark-submit sets it")
    command.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    return command


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is Connection:
        command.add_argument("--jdbc-url", help="address of the other database")
        command.add_argument(
            "--jdbc-user", help=f"its login; the password is ${PASSWORD_ENV_VAR}"
        )
        command.add_argument(
            "--jdbc-connections", type=int, default=Connection.max_connections
        )
        return
    flag = "--" + parameter.name.replace("_", "-")
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": {date: date.fromisoformat, Decimal: _decimal}.get(
                arg_type, arg_type
            )
        }
    command.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None


def _assignment(text: str) -> tuple[str, str]:
    column, _, value = map(str.strip, text.partition("="))
    if not (column and value):
        raise argparse.ArgumentTypeError(f"not of the form COLUMN=SQL: {text!r}")
    return column, value


def _run_rule(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.output)
    threshold, active = get_stored_rule(warehouse, arguments.key)
    if arguments.threshold is not None or arguments.no_threshold:
        threshold = arguments.threshold
    if arguments.active:
        active = arguments.active == "Y"
    return set_rule(warehouse, arguments.key, threshold, active=active)


def _run_statement(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.output)
    statement = _statement(spark, arguments)
    if statement.table == MONTHLY_TABLE:
        return execute_partitioned_statement(
            statement, get_monthly_store(warehouse, arguments.input), arguments.label
        )
    result = execute(statement, warehouse, arguments.input, arguments.label)
    if not (status := result.first()).applied:
        get_rejected_rows(warehouse, status.label).show(arguments.show, truncate=60)
        raise ConstraintViolationError(
            f"refused: {status.violating_rows} of {status.matched_rows} rows would break "
            + ", ".join(status.broken_constraints)
        )
    return result


def _statement(spark: SparkSession, arguments: argparse.Namespace) -> Statement:
    if arguments.operation == "delete":
        return Delete(arguments.table, arguments.where)
    if arguments.operation == "update":
        return Update(arguments.table, dict(arguments.set), arguments.where)
    if arguments.rows:
        return Insert(arguments.table, _rows(spark, arguments.rows))
    values = (expr(value).alias(column) for column, value in arguments.set)
    return Insert(arguments.table, spark.range(1).select(*values))


def _run_job(job: Job, spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = {
        option.name: getattr(arguments, option.name, None)
        for option in _get_job_options(job)
    }
    if getattr(arguments, "jdbc_url", None):
        password = os.environ.get(PASSWORD_ENV_VAR)
        options["connection"] = Connection(
            arguments.jdbc_url,
            arguments.jdbc_user,
            password,
            arguments.jdbc_connections,
        )
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, arguments.input, arguments.output, **options)
    return _write_result(
        job(spark, arguments.input, **options), job.__name__, arguments.output
    )


def _rows(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(filesystem.literal(path)) if path else None


def _run_summary(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    summary, options = PlantSummary(Warehouse(spark, arguments.output)), vars(arguments)
    if arguments.input:
        table_names = ("processing_plant", "waste_collection", "disposal")
        summary.open_with(*read_tables(spark, arguments.input, *table_names))
    changes = {
        table: RowChanges(
            _rows(spark, options[table]), _rows(spark, options[f"deleted_{table}"])
        )
        for table in _SUMMARY_SOURCES
    }
    return summary.read(summary.refresh(arguments.label, **changes))


def _run_inferences(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    closure_store = TransitiveClosureStore(Warehouse(spark, arguments.output))
    if arguments.input:
        triples = read_table(spark, arguments.input, "material_triple")
        closure_store.open_with(triples.filter(col("p") == IS_A))
    added = _rows(spark, arguments.added)
    deleted = _rows(spark, arguments.deleted)
    return closure_store.refresh(arguments.label, added, deleted)


def _run_as_of(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    disposals = disposals_as_of(
        read_raw_table(spark, arguments.input, HISTORY_TABLE), arguments.moment
    )
    return _write_result(disposals, "disposals_as_of", arguments.output)


def _run_walk(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    edges = read_table(spark, arguments.input, "category_hier")
    start_nodes = values_frame(spark, zip(arguments.nodes), "node_id string")
    paths = catalogue_walk(
        edges, start_nodes, upward=arguments.upward, max_depth=arguments.max_depth
    )
    return _write_result(paths, "catalogue_walk", arguments.output)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register_views(spark, arguments.input)
    return _write_result(spark.sql(arguments.query), "query_result", arguments.output)


def _write_result(result: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    if not output_dir:
        return result
    return Warehouse(result.sparkSession, output_dir).table(name).replace(result)
