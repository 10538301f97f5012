"""Score and rank phrases by the strength of association between their words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from kerbflow.llm.collocations.counting import PhraseCounts
from kerbflow.operators.joins import lookup
from kerbflow.operators.ordering import with_group_prefix_sum
from kerbflow.sources.scratch import snapshot

# DuckDB query that computes the collocations in ``documents`` with the default settings.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM starts, range(1, 5) sizes(size)
    WHERE place + size - 1 <= len(starts.words)
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 30
), inner_phrases AS (
    SELECT lang, words[place:place + size - 1] AS words, max(f) AS longer
    FROM candidates, range(1, 4) places(place), range(2, 4) sizes(size)
    WHERE size < len(candidates.words) AND place + size - 1 <= len(candidates.words)
    GROUP BY ALL
), weakest AS (
    SELECT c.lang, c.words, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l,
           tail.f AS r, (2000000::HUGEINT * c.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
LEFT JOIN inner_phrases USING (lang, words)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""

# Multiplying counts can overflow 64-bit integers.
_WIDE_DECIMAL = "decimal(20,0)"


def top_collocations(
    counts: PhraseCounts, top: int = 2000, subsumed_percent: int = 80
) -> DataFrame:
    """Return the top collocations per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is the phrase count and ``n`` is the language's total word count. For each two-way split,
    ``l`` and ``r`` are the counts of the two parts, and the score is the Dice coefficient
    2a / (l + r) in millionths, rounded down. The lowest-scoring split is used, the first on ties.
    A phrase is excluded if a longer frequent phrase containing it accounts for at least
    ``subsumed_percent`` percent of its occurrences. Ranking ties are broken by ``a`` descending,
    then by the phrase's bytes. A language without frequent phrases produces no rows.
    """
    candidates = counts.phrases.filter(col("phrase").contains(" ")).selectExpr(
        "lang", "phrase", "occurrences AS a", "split(phrase, ' ') AS words"
    )
    scored = _find_weakest_splits(candidates, counts.phrases)
    with_superphrase_counts = scored.join(
        _get_max_superphrase_counts(candidates).hint("merge"),
        ["lang", "phrase"],
        "left",
    )
    is_subsumed = 100 * col("longer").cast(_WIDE_DECIMAL) >= subsumed_percent * col(
        "a"
    ).cast(_WIDE_DECIMAL)
    top_phrases = _with_rank(
        with_superphrase_counts.filter(~is_subsumed.eqNullSafe(True))
    ).filter(col("rank") <= top)
    with_totals = lookup(top_phrases, counts.totals, "lang")
    return with_totals.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    splits = candidates.withColumn(
        "k", expr("explode(sequence(1, size(words) - 1))")
    ).selectExpr(
        "* EXCEPT (words)",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - size(words)) AS tail",
    )
    split_counts = lookup(splits, phrases.toDF("lang", "head", "l"), ["lang", "head"])
    split_counts = lookup(
        split_counts, phrases.toDF("lang", "tail", "r"), ["lang", "tail"], like=splits
    )
    score = expr(
        f"2000000 * cast(a AS {_WIDE_DECIMAL}) div (cast(l AS {_WIDE_DECIMAL}) + r)"
    ).alias("score")
    weakest_split = F.min(struct(score, "k", "l", "r")).alias("cut")
    return (
        split_counts.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("*", "cut.*")
        .drop("cut")
    )


def _get_max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the highest count among the longer candidates containing it."""
    return (
        candidates.filter("size(words) > 2")
        .withColumn("size", expr("explode(sequence(2, size(words) - 1))"))
        .withColumn("place", expr("explode(sequence(1, size(words) - size + 1))"))
        .groupBy(
            "lang", expr("array_join(slice(words, place, size), ' ')").alias("phrase")
        )
        .agg(F.max("a").alias("longer"))
    )


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add a per-language ``rank`` column, distributing large languages across multiple tasks."""
    with_sort_key = snapshot(
        scored.withColumn("order", expr("struct(-score AS s, -a AS a, phrase)"))
    )
    ranked = with_group_prefix_sum(with_sort_key, ["lang"], "order", lit(1), "better")
    return ranked.withColumn("rank", col("better") + 1)
