"""Checkpointed pipeline that turns raw documents into packed training sequences."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.queries import read_corpus_table
from kerbflow.sources import filesystem
from kerbflow.sources.pins import pin_inputs
from kerbflow.sources.scratch import scratch_folder, temporary_snapshots
from kerbflow.sources.warehouse import Table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
    tables: Sequence[str] = ("documents", "labels"),
) -> DataFrame:
    """Apply the stages to ``documents``, writing each output as Parquet for the next to read.

    When a stage completes, its intermediate results are removed and its output is committed by
    renaming the staging directory. A rerun with the same ``output_dir`` resumes after the last
    completed stage, or fails if the input files of ``tables`` have changed. Without
    ``output_dir``, output goes to the shared scratch directory.
    """
    base_dir = output_dir or scratch_folder(spark, "corpus")
    inputs = {
        name: read_corpus_table(spark, data_dir, name)
        for name in {"documents", *tables}
    }
    pin_inputs(Table(spark, f"{base_dir}/input_files"), inputs)
    docs = inputs["documents"]
    for stage_number, (name, stage) in enumerate(stages, start=1):
        path = f"{base_dir}/{stage_number}-{name}"
        if not filesystem.exists(spark, path):
            staging_path = f"{base_dir}/unfinished-{uuid.uuid4().hex}"
            with temporary_snapshots(spark):
                stage(spark, docs, data_dir).write.parquet(staging_path)
            filesystem.rename(spark, staging_path, path)
        docs = spark.read.parquet(filesystem.literal(path))
    return docs
