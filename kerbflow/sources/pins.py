"""Input file tracking, so that a run can resume only if its inputs are unchanged."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbflow.errors import ConfigurationError
from kerbflow.operators.digests import table_digest
from kerbflow.operators.frames import tagged_union
from kerbflow.sources import filesystem
from kerbflow.sources.warehouse import Table


def pin_inputs(manifest: Table, tables: Mapping[str, DataFrame]) -> None:
    """Record each table's file paths, sizes and mtimes. Raise if they differ from a prior run."""
    if not tables:
        return
    files = tagged_union(
        {name: _get_file_metadata(df) for name, df in tables.items()}, "table_name"
    )
    if manifest.exists():
        pinned = manifest.read().filter(col("table_name").isin(*tables))
        current = files.join(pinned, "table_name", "left_semi")
        if (
            changed := current.exceptAll(pinned)
            .union(pinned.exceptAll(current))
            .first()
        ):
            raise ConfigurationError(
                f"table {changed.table_name} has changed since this run began, at {changed.path}; "
                "give a new output folder"
            )
        files = files.join(pinned, "table_name", "left_anti")
    manifest.append(files)


def require_same_rows(
    verified_files: Table, copied_df: DataFrame, input_df: DataFrame, name: str
) -> None:
    """Raise if an input table's rows differ from the copy made by an earlier run.

    Files that pass are recorded in ``verified_files`` so later checks can skip the scan.
    """
    files = _get_file_metadata(input_df)
    if (
        label := f"files{table_digest(files).first().digest}"
    ) in verified_files.labels():
        return
    expected, actual = (
        table_digest(df.select(input_df.columns)).first()
        for df in (copied_df, input_df)
    )
    if expected.digest != actual.digest:
        raise ConfigurationError(
            f"table {name} has changed since its {expected.rows} rows were copied to the output "
            f"folder, and now has {actual.rows}; give a new output folder"
        )
    verified_files.append(files, label)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one row per input file of ``df``."""
    return df.sparkSession.read.format("binaryFile").load(
        list(map(path_of, df.inputFiles()))
    )


def path_of(uri: str) -> str:
    """Decode and glob-escape a file URI reported by Spark so readers match exactly that file."""
    return filesystem.literal(unquote(uri))


def _get_file_metadata(df: DataFrame) -> DataFrame:
    return list_input_files(df).select("path", "length", "modificationTime")
