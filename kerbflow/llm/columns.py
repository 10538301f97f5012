"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

ROW_COLUMN = "row"


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into the ``ROW_COLUMN`` struct and add ``working_cols`` beside it."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(c.alias(name) for name, c in working_cols.items())
    )


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack ``ROW_COLUMN`` and append ``result_cols``, replacing columns with the same name."""
    replaced_cols = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in replaced_cols
    ]
    return rows.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in passthrough_cols), *result_cols
    )


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(text_col).cast("binary")
