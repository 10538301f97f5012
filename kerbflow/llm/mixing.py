"""Mix sources to target weights by Poisson resampling, using only DataFrame operations."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.errors import ConfigurationError
from kerbflow.functions.draws import uniform
from kerbflow.llm.columns import ROW_COLUMN, unpack_row
from kerbflow.operators.joins import lookup
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.values import values_frame

# Copies of one document that a task generates before the work is split across tasks.
_COPIES_PER_TASK = 1024


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    source: str = "source",
    size: Column | None = None,
    temperature: float = 2.0,
    emphasis: Mapping[str, float] | None = None,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each source's target share and sampling rate as ``(source, size, share, rate)``.

    ``size`` is a per-document size, such as a token count. It defaults to 1, and null or negative
    sizes count as 0. The target output size is ``epochs`` times the input size. ``weights`` need
    not sum to 1. A source that is missing from ``weights`` or has zero size gets a share of 0, and
    null is treated as a regular source. Without ``weights``, each source is weighted by
    ``size ** (1 / temperature)``. In both cases, ``emphasis`` gives per-source weight multipliers.
    """
    emphasis = emphasis or {}
    factors = (epochs, *(weights or {}).values(), *emphasis.values())
    if temperature <= 0 or not all(0 <= factor < math.inf for factor in factors):
        raise ConfigurationError(
            "weights and epochs must not be negative, nor temperature zero"
        )
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    sizes = (
        docs.groupBy(col(source).cast("string"))
        .agg(F.sum(doc_size))
        .toDF("source", "size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = ((name, float(weight)) for name, weight in weights.items())
        weights_df = values_frame(
            docs.sparkSession, weight_rows, "name string, weight double"
        )
        weighted = sizes.join(weights_df, col("source").eqNullSafe(col("name")), "left")
    weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    if emphasis:
        emphasis_map = map_from_arrays(
            lit([*emphasis]), lit([*map(float, emphasis.values())])
        )
        weight *= coalesce(try_element_at(emphasis_map, "source"), lit(1.0))
    weighted = snapshot(weighted.select("source", "size", weight.alias("weight")))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = try_divide(share * epochs * (total_size or 0.0), col("size"))
    return weighted.select(
        "source", "size", share.alias("share"), zeroifnull(rate).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Replicate each row a Poisson-distributed number of times and shuffle all copies.

    The Poisson mean is the source's rate in ``rates``, as returned by :func:`repetition_rates`. The
    result has the input columns plus ``copy`` (zero-based) and ``shuffle_key``, and is sorted by
    that key. Counts and keys depend only on the ``identity`` columns and the seed, so they are
    stable across repartitioning and task retries. Nulls are hashed like other values, and texts
    pass through unchanged. Rows with the same identity are distinguished by their other columns.
    Exact duplicates are sampled once at the sum of their rates, which has the same distribution as
    independent sampling, so even a row that dominates a source is spread across the whole output.
    Empty input gives an empty result.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct(col(source).cast("string").alias("source"))
    # Use positional names instead of a struct: Spark 4.1 fails to prune one across two explodes.
    data_cols = [f"column_{i}" for i in range(len(docs.columns))]
    rows = docs.select("*", join_key, xxhash64(*identity)).toDF(
        *data_cols, "key", "row_hash"
    )
    keyed_rates = rates.select(struct("source").alias("key"), "rate")
    blocks = _explode_copy_blocks(
        rows, keyed_rates, data_cols, uniform("row_hash", seed, "count")
    )
    block_end = least(col("first") + _COPIES_PER_TASK, col("n"))
    # The keys are uniform, so equal-width range partitions give a global sort without sampling.
    shuffled = (
        blocks.select(
            *data_cols,
            "row_hash",
            _explode_range(col("first"), block_end, 1).alias("copy"),
        )
        .withColumn("copy_hash", xxhash64("row_hash", "copy"))
        .select(
            *data_cols, "copy", uniform("copy_hash", seed, "order").alias("shuffle_key")
        )
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    row = struct(
        *(col(data_col).alias(name) for data_col, name in zip(data_cols, docs.columns))
    )
    return unpack_row(shuffled.withColumn(ROW_COLUMN, row), "copy", "shuffle_key")


def _explode_copy_blocks(
    rows: DataFrame, rates: DataFrame, data_cols: list[str], draw: Column
) -> DataFrame:
    """Sample each row's copy count ``n`` and emit one row per block, with offset ``first``."""

    def sample_blocks(df: DataFrame) -> DataFrame:
        return (
            df.select(*data_cols, "row_hash", _poisson_quantile(draw).alias("n"))
            .filter(col("n") > 0)
            .withColumn("first", _explode_range(lit(0), col("n"), _COPIES_PER_TASK))
        )

    def repartition_blocks(blocks: DataFrame) -> DataFrame:
        return blocks.repartition(
            get_shuffle_partitions(rows.sparkSession), "row_hash", "first"
        )

    duplicate_hashes = snapshot(
        rows.groupBy("row_hash").count().filter("count > 1").drop("count")
    )
    all_unique = duplicate_hashes.isEmpty()
    unique_rows = (
        rows if all_unique else lookup(rows, duplicate_hashes, "row_hash", "left_anti")
    )
    blocks = sample_blocks(
        lookup(unique_rows, _with_poisson_range(rates), "key", like=rows)
    )
    if not rates.filter(col("rate") > _COPIES_PER_TASK).isEmpty():
        blocks = repartition_blocks(blocks)
    if all_unique:
        return blocks
    duplicate_counts = (
        lookup(rows, duplicate_hashes, "row_hash", "left_semi")
        .groupBy(*data_cols, "key")
        .count()
    )
    deduplicated = lookup(duplicate_counts, rates, "key", like=rows).withColumns(
        {
            "rate": col("rate") * col("count"),
            "row_hash": xxhash64(to_json(struct(*data_cols))),
        }
    )
    return blocks.union(
        repartition_blocks(sample_blocks(_with_poisson_range(deduplicated)))
    )


def _explode_range(start: Column, stop: Column, step: int) -> Column:
    return explode(sequence(start, stop - 1, lit(step)))


def _with_poisson_range(rates: DataFrame) -> DataFrame:
    """Add count bounds ``least`` and ``most``, beyond which the tail probability is negligible.

    Probabilities are relative to that of ``least``, and ``mass`` is their sum. Unlike
    ``exp(-rate)``, they do not underflow at large rates.
    """
    half_width = 10 * sqrt("rate") + 10
    with_bounds = rates.withColumns(
        {
            "least": greatest(floor(col("rate") - half_width), lit(0)),
            "most": ceil(col("rate") + half_width),
        }
    )
    return with_bounds.withColumn("mass", _search_poisson_cdf(lit(math.inf))["reached"])


def _poisson_quantile(draw: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``draw``."""
    return _search_poisson_cdf(draw * col("mass"))["count"]


def _search_poisson_cdf(target: Column) -> Column:
    """Scan counts upwards from ``least`` until the unnormalised CDF exceeds ``target``."""

    def accumulate(acc: Column, count: Column) -> Column:
        probability = acc["last"] * col("rate") / count
        next_state = _cdf_search_state(
            count, probability, acc["reached"] + probability, acc["target"]
        )
        return when(acc["reached"] > acc["target"], acc).otherwise(next_state)

    # Keep the target in the accumulator so it is evaluated once rather than at every step.
    initial_state = _cdf_search_state(col("least"), lit(1.0), lit(1.0), target)
    return aggregate(sequence(col("least") + 1, col("most")), initial_state, accumulate)


def _cdf_search_state(
    count: Column, pmf: Column, cdf: Column, target: Column
) -> Column:
    return struct(
        count.alias("count"),
        pmf.alias("last"),
        cdf.alias("reached"),
        target.alias("target"),
    )
