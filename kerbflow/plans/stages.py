"""Running jobs in stages, each into a folder of its own.

A stage reads the folders of the stages it needs, and then the input. It changes neither, so it can
be run again after a stop. A stage that has finished is entered in the run log and not repeated.
That holds only for the input files that the run began with, so it refuses to go on with others.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.errors import ConfigurationError
from kerbflow.operators.frames import row_counts
from kerbflow.sources.pins import pin_inputs
from kerbflow.sources.scratch import temporary_snapshots
from kerbflow.sources.tables import Folders, find_table_folder, folder_list, read_tables
from kerbflow.sources.warehouse import Warehouse, run_concurrently

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"
RUN_FILES = "run_files"

Report = Callable[[SparkSession, Folders], DataFrame]
Job = Callable[[SparkSession, Folders, str], DataFrame]


@dataclass(frozen=True)
class Stage:
    """Jobs that do not depend on one another, and the earlier stages whose tables they read.

    Where several of those hold a table, the one named last supplies it.
    """

    name: str
    jobs: Sequence[Job]
    needs: Sequence[str] = ()


def make_report_job(report: Report) -> Job:
    """The job that stores a report under the report's name."""

    def publish(spark: SparkSession, data_dir: Folders, output_dir: str) -> DataFrame:
        return (
            Warehouse(spark, output_dir)
            .table(report.__name__)
            .replace(report(spark, data_dir))
        )

    return publish


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    reads: Sequence[str],
    data_dir: Folders,
    output_dir: str | None,
    only: str | None = None,
) -> DataFrame:
    """Run all unfinished stages in order, or ``only`` one with those it needs.

    ``reads`` names the input tables of all stages. Returns the run log: one row for each table
    that a finished stage stored, with its row count.
    """
    warehouse = Warehouse(spark, output_dir)
    log = warehouse.table(RUN_LOG)
    due = _resolve_dependencies(stages, only) - set(log.labels())
    given = [name for name in reads if find_table_folder(spark, data_dir, name)]
    pin_inputs(
        warehouse.table(RUN_FILES),
        dict(zip(given, read_tables(spark, data_dir, *given))),
    )
    for step, stage in enumerate(stages, start=1):
        if stage.name in due:
            logger.info("stage %d of %d: %s", step, len(stages), stage.name)
            counts = _run_stage(stage, folder_list(data_dir), warehouse)
            entry = counts.select(
                lit(step).alias("step"), lit(stage.name).alias("stage"), "*"
            )
            log.append(entry, stage.name)
    return log.read().orderBy("step", "table_name")


def _resolve_dependencies(stages: Sequence[Stage], only: str | None) -> set[str]:
    names = [stage.name for stage in stages]
    if only is None:
        return set(names)
    if only not in names:
        raise ConfigurationError(
            f"no stage {only!r}; the stages are {', '.join(names)}"
        )
    wanted = {only}
    for stage in reversed(stages):
        if stage.name in wanted:
            wanted.update(stage.needs)
    return wanted


def _run_stage(stage: Stage, inputs: list[str], warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    folders = [f"{warehouse.folder}/{name}" for name in reversed(stage.needs)] + inputs
    output = Warehouse(spark, f"{warehouse.folder}/{stage.name}")
    with temporary_snapshots(spark):
        run_concurrently(
            spark, [partial(job, spark, folders, output.folder) for job in stage.jobs]
        )
    tables = {name: output.table(name).read() for name in output.table_names()}
    return row_counts(tables, "table_name")
