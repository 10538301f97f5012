"""Transitive inference over the ``isA`` facts in the triple store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_distinct, lit

from kerbflow.functions.measures import or_zero, total
from kerbflow.operators.graph import (
    nodes_within,
    path_counts,
    transitive_closure,
    walks_within,
)
from kerbflow.operators.joins import expand, lookup
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table

IS_A = "isA"
CHAIN_SEPARATOR = " → "
DEFAULT_MAX_STEPS = 5


def inference_chains(
    spark: SparkSession, data_dir: Folders, *, max_steps: int = DEFAULT_MAX_STEPS
) -> DataFrame:
    """Return every is-a chain of up to ``max_steps`` facts.

    Produces one row per chain. Cycles are followed up to the step limit.
    """
    return walks_within(_read_is_a_edges(spark, data_dir), max_steps).select(
        _chain_columns()
    )


def knowledge_base_inference(
    spark: SparkSession, data_dir: Folders, *, max_steps: int = DEFAULT_MAX_STEPS
) -> DataFrame:
    """Return every is-a chain of up to ``max_steps`` facts, with its material's pickup count."""
    pickups = read_table(spark, data_dir, "collection_fragment")
    pickup_counts = pickups.groupBy(col("waste_type").alias("src")).count()
    edges = _read_is_a_edges(spark, data_dir)
    chains = walks_within(
        edges, max_steps, lambda df: lookup(df, pickup_counts, "src", "left")
    )
    return chains.select(*_chain_columns(), or_zero("count").alias("usage_count"))


def transitive_closure_pairs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return every term-category pair in the transitive closure, with its shortest path length."""
    return transitive_closure(_read_is_a_edges(spark, data_dir)).selectExpr(
        "src AS material", "dst AS inferred_category", "steps AS min_steps"
    )


def closure_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute control totals over all acyclic is-a chains, with no length limit."""
    edges = _read_is_a_edges(spark, data_dir).filter("src <> dst")
    chain_stats = path_counts(edges).agg(
        F.max("steps").alias("depth"), F.sum("paths").alias("paths")
    )
    # Count endpoints from the edges: chains start and end with an edge, and each edge is a chain.
    return chain_stats.select(
        lit("Inference consistency check").alias("check_type"),
        edges.agg(count_distinct("src")).scalar().alias("distinct_materials"),
        edges.agg(count_distinct("dst")).scalar().alias("distinct_categories"),
        col("depth").alias("max_inference_depth"),
        or_zero("paths").cast("bigint").alias("total_inferences"),
    )


def inferred_labels(
    spark: SparkSession, data_dir: Folders, *, max_steps: int = DEFAULT_MAX_STEPS
) -> DataFrame:
    """Label each pickup with every category within ``max_steps`` is-a edges of its waste type."""
    pickups = read_table(spark, data_dir, "collection_fragment")
    categories = _infer_categories(
        pickups, _read_is_a_edges(spark, data_dir), max_steps
    )
    pickup_types = pickups.select("arrival_no", "collection_id", "waste_type")
    return expand(pickup_types, categories, "waste_type").drop("waste_type")


def inferred_category_totals(
    spark: SparkSession, data_dir: Folders, *, max_steps: int = DEFAULT_MAX_STEPS
) -> DataFrame:
    """Aggregate pickup count, total weight and distinct collectors by inferred category."""
    pickups = read_table(spark, data_dir, "collection_fragment")
    categories = _infer_categories(
        pickups, _read_is_a_edges(spark, data_dir), max_steps
    )
    collector_totals = pickups.groupBy("waste_type", "collector_id").agg(
        count("*").alias("pickups"), total("weight_kg").alias("weight")
    )
    return (
        expand(collector_totals, categories, "waste_type")
        .groupBy("category")
        .agg(
            F.sum("pickups").alias("pickup_count"),
            total("weight").alias("total_weight"),
            count_distinct("collector_id").alias("collector_count"),
        )
    )


def _read_is_a_edges(spark: SparkSession, data_dir: Folders) -> DataFrame:
    triples = read_table(spark, data_dir, "material_triple")
    return triples.filter(col("p") == IS_A).selectExpr("s AS src", "o AS dst").dropna()


def _chain_columns() -> list[Column]:
    return [
        col("src").alias("material"),
        col("path")[1].alias("direct_category"),
        col("dst").alias("inferred_category"),
        col("steps").alias("inference_steps"),
        array_join("path", CHAIN_SEPARATOR).alias("inference_chain"),
    ]


def _infer_categories(
    pickups: DataFrame, edges: DataFrame, max_steps: int
) -> DataFrame:
    """Infer categories by traversing only from the waste types present in ``pickups``."""
    pairs = nodes_within(edges, pickups.selectExpr("waste_type AS src"), max_steps)
    return snapshot(pairs.selectExpr("src AS waste_type", "dst AS category"))
