"""Corpus pipeline: quality filtering, deduplication, source mixing and sequence packing.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains ``documents.parquet`` and ``labels.parquet``. Every stage except the last
preserves its input columns, regardless of their names, and empty input produces empty output.
Rerunning with the same output folder resumes after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from kerbflow.llm import settings
from kerbflow.llm.columns import unpack_row, pack_row
from kerbflow.llm.mixing import mix_sources, repetition_rates
from kerbflow.llm.packing import assemble_sequences, pack
from kerbflow.llm.pipeline import run_stages
from kerbflow.llm.queries import quality_classifier
from kerbflow.llm.repeats import drop_repeated_passages
from kerbflow.llm.simhash import drop_near_duplicates
from kerbflow.llm.tokens import tokenize_documents, tokenizer_file
from kerbflow.session import build_session
from kerbflow.sources.scratch import temporary_snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the minimum quality score. Null text is scored as empty."""
    scored = quality_classifier(spark, docs, sf_dir).score(
        pack_row(docs, text=col("text"))
    )
    return unpack_row(scored.filter(col("score") >= settings.MIN_QUALITY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the lowest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, **settings.NEAR_DUPLICATES)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents that become empty.

    Rows whose text was already null or empty are kept. ``n_chars`` is recomputed if present.
    """
    deduplicated = drop_repeated_passages(docs, settings.REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch using the target source weights. Null is a separate source."""
    # Prefix the input columns to avoid name collisions with the two that mixing adds.
    prefixed = docs.toDF(*(f"own_{name}" for name in docs.columns))
    rates = repetition_rates(docs, **settings.MIXTURE)
    mixed = mix_sources(
        prefixed, rates, source="own_source", identity=["own_doc_id", "own_text"]
    )
    return mixed.drop("copy", "shuffle_key").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token id sequences. Null text counts as empty."""
    tokenizer = tokenizer_file(settings.TOKENIZER)
    chunks = tokenize_documents(
        docs, tokenizer, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT
    )
    # Materialize the chunks so tokenization and packing do not need concurrent Python workers.
    with temporary_snapshot(chunks) as materialized:
        return assemble_sequences(pack(materialized, settings.SEQUENCE_TOKENS))


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", drop_repeats),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and return ``(sequence_id, n_tokens, doc_ids, lengths, ids)``."""
    return run_stages(spark, sf_dir, PIPELINE_STAGES, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    print(run(build_session(), arguments.input, arguments.output).count(), "sequences")
