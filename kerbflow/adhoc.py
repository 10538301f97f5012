"""Register tables as temporary views for ad hoc SQL queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.errors import MissingTableError
from kerbflow.functions.fragments import NODES
from kerbflow.jobs.audit.history import HISTORY_TABLE
from kerbflow.jobs.fragments.layout import ALL_FRAGMENTS_VIEW, fragment_table
from kerbflow.jobs.graphs.teams import TEAM_INDEX_TABLE
from kerbflow.jobs.graphs.upkeep import TransitiveClosureStore
from kerbflow.jobs.reports.plant_summary import CURRENT_SUMMARY_VIEW, PlantSummary
from kerbflow.jobs.storage.colocation import get_colocated_collections
from kerbflow.jobs.storage.months import MONTHLY_TABLE, get_monthly_store
from kerbflow.jobs.views import NODE_DISPOSALS_TABLE, read_node_disposals, transactions
from kerbflow.schemas import TABLES
from kerbflow.sources.tables import Folders, find_table_folder, read_table
from kerbflow.sources.warehouse import Warehouse

# Derived datasets maintained by jobs: (view name, table to check for existence, reader).
_DERIVED_TABLES: tuple[tuple[str, str, Callable[[Warehouse], DataFrame]], ...] = (
    (
        MONTHLY_TABLE,
        f"{MONTHLY_TABLE}_location",
        lambda wh: get_monthly_store(wh).read(),
    ),
    (CURRENT_SUMMARY_VIEW, "plant_summary", lambda wh: PlantSummary(wh).read()),
    (
        "current_inference",
        "inference_pair",
        lambda wh: TransitiveClosureStore(wh).pairs(),
    ),
    (
        "colocated_disposal",
        "colocated_collection_layout",
        lambda wh: get_colocated_collections(wh).joined(),
    ),
    (TEAM_INDEX_TABLE, TEAM_INDEX_TABLE, lambda wh: wh.table(TEAM_INDEX_TABLE).read()),
    (HISTORY_TABLE, HISTORY_TABLE, lambda wh: wh.table(HISTORY_TABLE).read()),
)


def register_views(spark: SparkSession, data_dir: Folders) -> list[str]:
    """Register each table in ``data_dir`` as a temporary view and return the view names.

    Also registers each node's fragment, the union of the fragments, the current node disposals,
    the financial transactions and the derived tables maintained by other jobs, provided their
    underlying tables exist.
    """
    views = {}
    for name in TABLES:
        try:
            views[name] = read_table(spark, data_dir, name)
        except MissingTableError:
            continue
    if (pickups := views.get("collection_fragment")) is not None:
        views |= {
            fragment_table(node): pickups.filter(col("node") == node) for node in NODES
        }
        views[ALL_FRAGMENTS_VIEW] = pickups.filter(col("node").isin(*NODES))
    if find_table_folder(spark, data_dir, NODE_DISPOSALS_TABLE, "disposal_log"):
        views[NODE_DISPOSALS_TABLE] = read_node_disposals(spark, data_dir)
    for view, table, reader in _DERIVED_TABLES:
        if folder := find_table_folder(spark, data_dir, table):
            views[view] = reader(Warehouse(spark, folder))
    if "orders" in views:
        views["transactions"] = transactions(views["orders"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
