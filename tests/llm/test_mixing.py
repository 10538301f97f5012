import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import expr, xxhash64

from kerbflow.errors import ConfigurationError
from kerbflow.functions.draws import uniform
from kerbflow.llm import queries, settings
from kerbflow.llm.mixing import mix_sources, repetition_rates
from kerbflow.sources.values import values_frame
from tests.llm.support import CONFLICTING_COLUMNS, documents, edge_case_rows
from tests.support import (
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
)


def poisson_quantile(rate, probability):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


def skewed_documents(spark):
    source_expr = (
        "if(id < 3200, 'web', if(id < 3800, 'books', if(id < 3900, 'x', NULL)))"
    )
    return spark.range(4000).selectExpr(
        "id AS doc_id", "'same' AS text", f"{source_expr} AS source"
    )


def test_copy_counts_match_inverse_poisson_cdf_at_small_and_large_rates(spark):
    rates = {"rare": 0.05, "even": 1.0, "dense": 40.0, "huge": 2500.0}
    sources = ["rare", "even", "dense"] * 100 + ["huge"] * 2
    rows = [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    docs_df = values_frame(spark, rows, "doc_id bigint, text string, source string")
    hashed_df = docs_df.withColumn("row_hash", xxhash64("doc_id", "text"))
    draws = hashed_df.select(
        "doc_id", "source", uniform("row_hash", 7, "count")
    ).collect()
    expected = [
        (doc_id, n)
        for doc_id, source, u in draws
        for n in range(poisson_quantile(rates[source], u))
    ]
    rates_df = values_frame(spark, rates.items(), "source string, rate double")
    assert collect_sorted_rows(
        mix_sources(docs_df, rates_df, seed=7), "doc_id", "copy"
    ) == sorted(expected)


def test_mix_matches_weights_and_order_is_independent_of_partitioning(
    spark, as_if_large
):
    docs_df = skewed_documents(spark)
    rates_df = repetition_rates(
        docs_df, {"web": 1, "books": 2, None: 1, "absent": 9}, epochs=2
    )
    mixed_df = mix_sources(docs_df, rates_df)
    mixed_rows = mixed_df.collect()
    expected = {"web": 2000, "books": 4000, None: 2000}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected, rel=0.08
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert mixed_rows == mix_sources(docs_df.repartition(7), rates_df).collect()
    assert largest_partition_share(mixed_df) < 0.3


@pytest.mark.parametrize("extra", ["map('same', 1)", "id"])
def test_duplicate_documents_keep_their_weight_without_partition_skew(
    spark, as_if_large, extra
):
    docs_df = spark.range(6000).selectExpr(
        "if(id < 3000, NULL, id) AS doc_id",
        "'same' AS text",
        "'web' AS source",
        f"{extra} AS more",
    )
    rates_df = repetition_rates(docs_df)
    mixed_df = mix_sources(docs_df, rates_df)
    mixed_rows = mixed_df.collect()
    assert sum(row.doc_id is None for row in mixed_rows) == pytest.approx(
        3000, rel=0.06
    )
    assert sum(row.doc_id is None for row in mixed_rows[:1000]) == pytest.approx(
        500, rel=0.15
    )
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)
    assert mixed_rows == mix_sources(docs_df.repartition(7), rates_df).collect()
    assert largest_partition_share(mixed_df) < 0.3


def test_temperature_flattens_source_distribution(spark):
    size_expr = expr(
        "CASE source WHEN 'web' THEN 0.5 WHEN 'x' THEN 1 WHEN 'books' THEN -1 END"
    )
    rates_df = repetition_rates(skewed_documents(spark), size=size_expr, temperature=2)
    expected = {None: 0, "books": 0, "web": 0.8 * 1700 / 1600, "x": 0.2 * 1700 / 100}
    assert dict(collect_sorted_rows(rates_df, "source", "rate")) == pytest.approx(
        expected
    )
    with pytest.raises(ConfigurationError):
        repetition_rates(skewed_documents(spark), {"web": -1})


def test_edge_case_rows_and_conflicting_columns_pass_through(spark):
    docs_df = documents(spark, edge_case_rows(), clashing=True)
    mixed_rows = mix_sources(docs_df, repetition_rates(docs_df, epochs=15)).collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} == set(edge_case_rows())
    assert [name for name in CONFLICTING_COLUMNS if mixed_rows[0][name] != name] == [
        "copy"
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, repetition_rates(docs_df)).isEmpty()


def test_query_samples_equal_sized_sources_at_configured_rates(spark):
    input_dir = sample_folder("sf0.1")
    docs_df = queries.read_corpus_table(spark, input_dir, "documents")
    hashed_df = docs_df.withColumn("hash", xxhash64("doc_id", "text"))
    draws = hashed_df.select("doc_id", "source", uniform("hash", 0, "count")).collect()
    sizes = Counter(source for _, source, _ in draws)
    weights = {
        s: n**0.5 * settings.MIXTURE["emphasis"].get(s, 1) for s, n in sizes.items()
    }
    rates = {
        s: len(draws) * weights[s] / sum(weights.values()) / sizes[s] for s in sizes
    }
    expected = Counter(
        {(doc_id, s): poisson_quantile(rates[s], draw) for doc_id, s, draw in draws}
    )
    mixed_rows = collect_sorted_rows(
        queries.mixed_documents(spark, input_dir), "doc_id", "source"
    )
    assert Counter(mixed_rows) == expected
    observed_rates = [
        n / sizes[source] for source, n in Counter(s for _, s in mixed_rows).items()
    ]
    assert min(observed_rates) < 0.3 and max(observed_rates) > 2.5


def test_mixing_plan_has_no_python_udfs_or_range_partitioning(spark):
    plan = get_physical_plan(queries.mixed_documents(spark, sample_folder("sf0.001")))
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "rangepartitioning")
        if keyword in plan
    ]
