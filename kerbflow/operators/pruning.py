"""Range-based data skipping for joining a small batch to a large table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_date

from kerbflow.operators.sizes import is_estimated_small

# Batch keys are grouped into this many equal-width bins, which are then merged into fewer ranges.
_CELLS = 4096
_RANGES = 128

Range = tuple[int, int]


def prune_by_key_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str, *, width: int = 1
) -> DataFrame:
    """Filter ``stored_df`` to ranges around the batch's values of ``key``, an integer or date.

    The ranges cover ``width`` values starting at each non-null batch key and exclude the widest
    gaps, so a few outlier keys do not force a scan of everything in between. The bounds are
    literals, so predicate pushdown skips the files and row groups outside them. A table that is
    cheaper to scan than to prune is returned unfiltered.
    """
    if is_estimated_small(stored_df):
        return stored_df
    is_date = dict(batch_df.dtypes)[key] == "date"
    keys_df = batch_df.select(
        (unix_date(key) if is_date else col(key)).alias("number")
    ).dropna()
    min_key, max_key = keys_df.agg(F.min("number"), F.max("number")).first()
    if min_key is None:
        return stored_df.limit(0)
    bin_width = max(1.0, (max_key - min_key) / _CELLS)
    bin_id = floor((col("number") - float(min_key)) / bin_width)
    bins = keys_df.groupBy(bin_id).agg(F.min("number"), F.max("number")).collect()
    ranges = _merge_cells(
        sorted((low, high + width - 1) for _, low, high in bins), bin_width
    )
    return stored_df.filter(
        _build_range_predicate(
            key, ranges, "date_from_unix_date({})" if is_date else "{}"
        )
    )


def _merge_cells(bins: list[Range], min_gap: float) -> list[Range]:
    """Merge adjacent bins into ranges, splitting only at the widest gaps above ``min_gap``."""
    gaps = sorted((bins[i][0] - bins[i - 1][1], i) for i in range(1, len(bins)))
    splits = [
        0,
        *sorted(i for gap, i in gaps[1 - _RANGES :] if gap > min_gap),
        len(bins),
    ]
    return [
        (bins[start][0], bins[stop - 1][1]) for start, stop in zip(splits, splits[1:])
    ]


def _build_range_predicate(key: str, ranges: list[Range], literal_template: str) -> str:
    """Build a nested SQL predicate that tests each row with a binary search over the ranges."""
    low = literal_template.format(ranges[0][0])
    high = literal_template.format(ranges[-1][1])
    bounds_check = f"`{key}` >= {low} AND `{key}` <= {high}"
    mid = len(ranges) // 2
    if not mid:
        return bounds_check
    lower, upper = (
        _build_range_predicate(key, half, literal_template)
        for half in (ranges[:mid], ranges[mid:])
    )
    return f"{bounds_check} AND ({lower} OR {upper})"
