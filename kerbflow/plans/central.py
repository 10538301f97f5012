"""End-to-end workflow for the central schema."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs.changes.deletes import collection_delete_cascade
from kerbflow.jobs.limits.plants import disposal_intake
from kerbflow.jobs.limits.vehicle import collection_intake
from kerbflow.jobs.loads.core_schema import core_schema_load
from kerbflow.jobs.reports.core import core_report_run
from kerbflow.plans.stages import Stage, run_stages
from kerbflow.schemas import PRIMARY_KEYS
from kerbflow.sources.tables import Folders

INPUTS = (*PRIMARY_KEYS, "collection_change")

STAGES = (
    Stage("load", [core_schema_load]),
    Stage("collections", [collection_intake], needs=["load"]),
    Stage("disposals", [disposal_intake], needs=["load", "collections"]),
    Stage("deletes", [collection_delete_cascade], needs=["collections", "disposals"]),
    Stage("reports", [core_report_run], needs=["load", "disposals", "deletes"]),
)


def core_end_to_end_run(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    only: str | None = None,
) -> DataFrame:
    """Load and validate, ingest collections and disposals, cascade deletes and publish reports.

    Each stage processes the rows accepted upstream. A rerun with the same ``output_dir`` resumes
    after the last completed stage, or fails if the input has changed. Returns the row count of
    every output table.
    """
    return run_stages(spark, STAGES, INPUTS, data_dir, output_dir, only)
