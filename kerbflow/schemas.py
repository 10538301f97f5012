"""DDL schemas for all input tables. ``NOT NULL`` marks a required column."""

from functools import cache

from pyspark.sql.types import StructType

TABLES = {
    "collector": """
        collector_id bigint NOT NULL, full_name string NOT NULL, area_zone string NOT NULL,
        contact string NOT NULL, vehicle_no string NOT NULL, vehicle_capacity decimal(10,2),
        vehicle_type string, parent_id bigint, relationship string""",
    "client": """
        client_id bigint NOT NULL, client_name string NOT NULL, address string NOT NULL,
        city string NOT NULL, category string NOT NULL""",
    "waste_type": """
        type_id bigint NOT NULL, type_name string NOT NULL, disposable boolean NOT NULL,
        recyclable boolean NOT NULL, unit_cost decimal(10,2) NOT NULL""",
    "processing_plant": """
        plant_id bigint NOT NULL, plant_location string NOT NULL,
        capacity decimal(10,2) NOT NULL, supervisor string NOT NULL""",
    "waste_collection": """
        collection_id bigint NOT NULL, collector_id bigint NOT NULL, client_id bigint NOT NULL,
        type_id bigint NOT NULL, date_collected date NOT NULL, weight decimal(10,2) NOT NULL""",
    "disposal": """
        disposal_id bigint NOT NULL, collection_id bigint NOT NULL, plant_id bigint NOT NULL,
        date_processed date NOT NULL, output_material string NOT NULL, status string NOT NULL""",
    "collection_change": """
        change_id bigint NOT NULL, op string NOT NULL, requested_at timestamp_ntz NOT NULL,
        collection_id bigint, collector_id bigint, client_id bigint, type_id bigint,
        date_collected date, weight decimal(10,2)""",
    "collection_fragment": """
        arrival_no bigint NOT NULL, node string NOT NULL, received_at timestamp_ntz NOT NULL,
        collection_id bigint, client_id bigint, collector_id bigint, collection_date date,
        weight_kg decimal(10,2), waste_type string, status string""",
    "disposal_log": """
        log_id bigint NOT NULL, statement_id bigint NOT NULL, op string NOT NULL,
        changed_at timestamp_ntz NOT NULL, audited boolean NOT NULL, disposal_id bigint,
        collection_id bigint, disposal_date date, disposal_method string, facility string""",
    "category_hier": "parent_id string, child_id string, relationship string",
    "material_triple": "s string, p string, o string",
    "session_snapshot": """
        snapshot_id bigint NOT NULL, pid bigint NOT NULL, captured_at timestamp_ntz NOT NULL,
        usename string, application_name string, session_state string, query_text string,
        query_start timestamp_ntz,
        lock_list array<struct<
            locktype: string, database_oid: bigint, relation_name: string, page_no: int,
            tuple_no: int, virtualxid: string, transactionid: bigint, classid: bigint,
            objid: bigint, objsubid: int, virtualtransaction: string, lock_mode: string,
            is_granted: boolean>>""",
    "local_ledger": "txn_id bigint NOT NULL, description string, amount decimal(10,2)",
    "remote_ledger": "txn_id bigint NOT NULL, description string, amount decimal(10,2)",
    "orders": """
        o_orderkey bigint NOT NULL, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}

# Primary keys of the central schema, with parent tables listed before their children.
PRIMARY_KEYS = {
    "collector": "collector_id",
    "client": "client_id",
    "waste_type": "type_id",
    "processing_plant": "plant_id",
    "waste_collection": "collection_id",
    "disposal": "disposal_id",
}

# Wider types also accepted for a column. Unchecked deductions can overflow capacity's declared type.
WIDENED_COLUMN_TYPES = {("processing_plant", "capacity"): "decimal(20,2)"}

UNIQUE_COLUMNS = {"collector": "vehicle_no", "waste_type": "type_name"}

# Parents of each child table. Each foreign key has the same name as the parent's primary key.
PARENT_TABLES = {
    "waste_collection": ("collector", "client", "waste_type"),
    "disposal": ("waste_collection", "processing_plant"),
}


@cache
def schema_of(table: str) -> StructType:
    """Return a table's declared schema. Parsing the DDL requires an active SparkSession."""
    return StructType.fromDDL(TABLES[table])


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return schema_of(table).fieldNames()


def required_columns(table: str) -> list[str]:
    """Return the names of a table's non-nullable columns."""
    return [field.name for field in schema_of(table) if not field.nullable]
