"""Queries that run each operator with production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. Results
are narrow reports that represent texts, tokens and payloads by their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    unhex,
    when,
)

from kerbflow.llm import settings
from kerbflow.llm.collocations.counting import count_phrases
from kerbflow.llm.collocations.scoring import top_collocations
from kerbflow.llm.columns import encode_utf8
from kerbflow.llm.impact_search import ImpactIndex
from kerbflow.llm.language_model.model import LanguageModel
from kerbflow.llm.mixing import mix_sources, repetition_rates
from kerbflow.llm.onebit_search import OneBitIndex
from kerbflow.llm.packing import pack
from kerbflow.llm.quality import QualityClassifier
from kerbflow.llm.repeats import SPANS_COLUMN, remove_spans, with_repeated_spans
from kerbflow.llm.sharding import assign_shards
from kerbflow.llm.simhash import near_duplicate_groups
from kerbflow.llm.token_counts import with_token_counts
from kerbflow.llm.tokens import tokenize_documents, tokenizer_file
from kerbflow.llm.warc.reader import read_packages
from kerbflow.llm.warc.writer import write_packages
from kerbflow.operators.joins import lookup
from kerbflow.sources import filesystem
from kerbflow.sources.scratch import scratch_folder, snapshot

# Equivalent DuckDB queries over the same tables, for results that can be expressed in SQL.
TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31),
           1)), '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> response THEN response END AS refers_to
FROM payloads
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(filesystem.literal(f"{data_dir}/{name}.parquet"))


def in_fold(fold: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to ``fold``. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % settings.FOLDS).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 approximate nearest neighbours by cosine similarity for every fiftieth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 integer inner products for every hundredth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return ImpactIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, **settings.NEAR_DUPLICATES)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, with each source resampled to its target share."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, repetition_rates(docs, **settings.MIXTURE))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = tokenizer_file(settings.TOKENIZER)
    pieces = tokenize_documents(
        docs, tokenizer, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack(checksummed, settings.SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 8 shards of roughly equal byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(encode_utf8("text")).cast("bigint") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        unhex(sha2(encode_utf8("text"), 256)).alias("text_digest"),
    )
    assigned = assign_shards(
        docs, col("size"), col("text_digest"), col("doc_id"), shards=8
    )
    return assigned.drop("text_digest").withColumn("grown_shard", lit(None).cast("int"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and report each page's record."""
    archive_dir = output_dir or scratch_folder(spark, "archives")
    write_packages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    verified_digest = when(col("intact"), substring_index("payload_digest", ":", -1))
    records = snapshot(
        read_packages(spark, archive_dir).select(
            "page_id",
            "record_type",
            coalesce("refers_to", "record_id").alias("payload_record"),
            length("payload").cast("bigint").alias("payload_bytes"),
            verified_digest.alias("payload_digest"),
        )
    )
    is_response = col("record_type") == "response"
    payloads = (
        records.filter(is_response)
        .drop("record_type")
        .withColumnRenamed("page_id", "holder")
    )
    pages = records.select("page_id", "record_type", "payload_record")
    return lookup(pages, payloads.distinct(), "payload_record", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(~is_response, col("holder")).alias("refers_to"),
    )


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train the quality classifier on the ``labels`` table, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return QualityClassifier.fit(
        docs, labels.filter(~in_fold(settings.QUALITY_HELD_OUT_FOLD))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality_classifier(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        in_fold(settings.QUALITY_HELD_OUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= settings.MIN_QUALITY).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the recurrent model and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(settings.LANGUAGE_MODEL_HELD_OUT_FOLD)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, and a digest of the remainder."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = with_repeated_spans(docs, settings.REPEAT_BYTES).withColumn(
        "kept", remove_spans()
    )
    num_bytes = length(encode_utf8("text")).cast("bigint")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size(SPANS_COLUMN).cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_phrases(docs, **settings.FREQUENT_PHRASES)
    return top_collocations(counts, **settings.COLLOCATIONS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_bytes = docs.withColumn(
        "n_bytes", length(encode_utf8("text")).cast("bigint")
    )
    counts = with_token_counts(
        docs_with_bytes, tokenizer_file(settings.COUNTING_TOKENIZER)
    ).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > settings.CONTEXT_TOKENS)
