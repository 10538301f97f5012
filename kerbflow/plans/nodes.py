"""End-to-end workflow for the two nodes."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs.audit.trail import disposal_audit_trail
from kerbflow.jobs.fragments.layout import fragment_repair
from kerbflow.jobs.fragments.listings import (
    collections_in_weight_range,
    cross_fragment_pair_counts,
)
from kerbflow.jobs.fragments.totals import collector_type_mix, waste_type_stats
from kerbflow.jobs.graphs.catalogue import category_rollup
from kerbflow.jobs.graphs.inference import knowledge_base_inference
from kerbflow.jobs.graphs.teams import team_rollup
from kerbflow.jobs.limits.business import business_limit_load
from kerbflow.jobs.locks.blocking import blocking_pairs
from kerbflow.jobs.locks.sessions import active_sessions
from kerbflow.jobs.quality.hardening import constraint_hardening
from kerbflow.jobs.quality.reconcile import orphan_recovery
from kerbflow.plans.stages import Stage, make_report_job, run_stages
from kerbflow.sources.tables import Folders

INPUTS = (
    "collection_fragment",
    "disposal_log",
    "collector",
    "category_hier",
    "material_triple",
    "session_snapshot",
)

_REPAIR_STAGES = ["fragment"]
_RECOVERY_STAGES = ["recover"]

STAGES = (
    Stage("fragment", [fragment_repair]),
    Stage(
        "join",
        [
            make_report_job(collections_in_weight_range),
            make_report_job(cross_fragment_pair_counts),
        ],
        _REPAIR_STAGES,
    ),
    Stage(
        "aggregate",
        [make_report_job(waste_type_stats), make_report_job(collector_type_mix)],
        _REPAIR_STAGES,
    ),
    Stage("recover", [orphan_recovery], _REPAIR_STAGES),
    Stage("locks", [make_report_job(blocking_pairs), make_report_job(active_sessions)]),
    Stage("harden", [constraint_hardening], _RECOVERY_STAGES),
    Stage("audit", [disposal_audit_trail]),
    # These two stages bypass hardening, which rejects the fine-grained material codes they need.
    Stage(
        "rollup",
        [make_report_job(category_rollup), make_report_job(team_rollup)],
        _RECOVERY_STAGES,
    ),
    Stage("infer", [make_report_job(knowledge_base_inference)], _RECOVERY_STAGES),
    Stage("limits", [business_limit_load], ["harden"]),
)


def node_end_to_end_run(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    only: str | None = None,
) -> DataFrame:
    """Run the ten stages for the two nodes in order, or ``only`` one and its dependencies.

    Pickups go through fragment repair, orphan removal, constraint hardening and the business limit
    load, each step processing the rows retained by the previous one. A rerun with the same
    ``output_dir`` resumes after the last completed stage, or fails if the input has changed.
    Returns the row count of every output table.
    """
    return run_stages(spark, STAGES, INPUTS, data_dir, output_dir, only)
