import hashlib
import random
import re

import numpy as np
import pytest

from kerbflow.llm import synchronising
from kerbflow.llm.periodic import (
    drop_periodic_runs,
    summarise_periodic_runs,
    with_periodic_runs,
)
from kerbflow.llm.synchronising import Stretches, find_runs, synchronising_positions
from tests.llm.support import documents, edge_case_rows, generate_prose
from tests.support import get_physical_plan, collect_sorted_rows


def reference_runs(words, min_words=0):
    """Find periodic runs by brute force, checking every period at every position."""
    word_ids = {}
    symbols = np.array(
        [word_ids.setdefault(word, len(word_ids)) for word in words], np.int32
    )
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        matches = symbols[:-period] == symbols[period:]
        if np.count_nonzero(matches) >= period:
            mismatches = [-1, *np.flatnonzero(~matches).tolist(), len(matches)]
            for before, after in zip(mismatches, mismatches[1:]):
                if (length := after - before - 1 + period) >= max(
                    min_words, 2 * period
                ):
                    period_by_span.setdefault((before + 1, length), period)
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_report(doc_id, words):
    runs = reference_runs(words, 12)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    serialised_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(s).hexdigest() for s in (serialised_runs, collapsed)),
    )


def compute_run_tuples(symbols):
    start, stop, period = find_runs(np.array([*symbols, 10**9], np.int32), len(symbols))
    return list(zip(start.tolist(), (stop - start).tolist(), period.tolist()))


def nested_repeats(rng, size):
    """Generate a sequence of nested repeats, most of which end in a partial period."""
    symbols = rng.choices(range(3), k=rng.randint(1, 4))
    while len(symbols) < size:
        unit = symbols[-rng.randint(1, len(symbols)) :]
        repeat_count = rng.choice([1, 1, 2, 30 if len(unit) < 8 else 3])
        symbols += (unit * (repeat_count + 1))[
            : repeat_count * len(unit) + rng.randrange(len(unit))
        ]
        symbols += rng.choices(range(4), k=rng.choice([0, 0, 1, 3]))
    return symbols[:size]


def adversarial_sequences():
    rng, fibonacci = random.Random(7), [0]
    while len(fibonacci) < 600:
        fibonacci = [new for old in fibonacci for new in ([0, 1], [0])[old]]
    yield from ([], [0], [0] * 300, fibonacci, [n.bit_count() % 2 for n in range(512)])
    for period, left, right in [
        (2, 201, 201),
        (3, 100, 250),
        (5, 333, 152),
        (11, 402, 400),
    ]:
        yield [n % period for n in [*range(left), *range(right)]]
    for _ in range(150):
        yield nested_repeats(rng, rng.randint(5, 400))
        yield rng.choices(range(2), k=rng.randint(2, 80))


def test_finds_all_runs_with_smallest_period():
    for symbols in adversarial_sequences():
        assert compute_run_tuples(symbols) == reference_runs(symbols)


def test_finds_squares_of_every_period_at_text_boundaries():
    for period in range(1, 200):
        assert compute_run_tuples([*range(period)] * 2) == [(0, 2 * period, period)]


def test_hash_collisions_do_not_affect_results(monkeypatch):
    original_hash = synchronising.scrambled
    monkeypatch.setattr(
        synchronising, "scrambled", lambda n: original_hash(n) & np.uint64(7 << 61)
    )
    for symbols in list(adversarial_sequences())[:60]:
        assert compute_run_tuples(symbols) == reference_runs(symbols)


@pytest.mark.parametrize("scale", [4, 64])
def test_synchronising_positions_are_sparse_with_bounded_gaps(scale):
    window_hashes = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    positions = synchronising_positions(
        window_hashes, Stretches(*np.empty((3, 0), np.int64)), scale
    )
    assert (
        len(positions) < 2.2 * len(window_hashes) / scale
        and np.diff(positions).max() <= scale
    )


def test_long_periodic_texts_avoid_quadratic_runtime():
    assert compute_run_tuples([0] * 500_000) == [(0, 500_000, 1)]
    half = [n % 2 for n in range(200_001)]
    assert len(compute_run_tuples(half + half)) == 100_003


def test_report_matches_brute_force_reference(spark):
    repeated_passage = generate_prose(8, 45)
    rows = edge_case_rows() + [
        (
            20,
            f"{generate_prose(7)} {repeated_passage}\n{repeated_passage}\t{repeated_passage} {generate_prose(9)}",
        ),
        (21, "la " * 11),
        (22, "la " * 12 + "and " + "di da " * 6),
        (23, "di da " * 3),
        (24, "La la " * 6),
        (25, " ".join(map(str, nested_repeats(random.Random(3), 900)))),
    ]
    report_df = summarise_periodic_runs(
        documents(spark, rows, clashing=True).coalesce(1)
    )
    expected = [
        reference_report(doc_id, (text or "").encode().split()) for doc_id, text in rows
    ]
    assert sorted(collect_sorted_rows(report_df), key=repr) == sorted(
        expected, key=repr
    )
    assert "Exchange" not in get_physical_plan(report_df)


def reference_trim(text):
    if text is None:
        return None
    runs = reference_runs(text.encode().split(), 12)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    spaced_words = re.findall(r"\s*\S+|\s+", text, re.ASCII)
    return "".join(
        word for pos, word in enumerate(spaced_words) if pos not in dropped_positions
    )


def test_dropping_runs_preserves_surrounding_whitespace(spark):
    rng = random.Random(4)
    separators = [" ", "\n", "\t ", "\r\n\n"]
    rows = edge_case_rows() + [
        (20, "  Title\n\n" + "buy it now\n" * 5 + "\n\tend \n"),
        (21, "é " * 12),
    ]
    for doc_id in range(30, 50):
        rows.append(
            (
                doc_id,
                "".join(
                    f"{rng.choice(separators)}{n}" for n in nested_repeats(rng, 200)
                ),
            )
        )
    docs_df = documents(spark, rows, clashing=True).coalesce(1)
    trimmed_df = drop_periodic_runs(docs_df)
    actual = collect_sorted_rows(trimmed_df, "doc_id", "text")
    assert trimmed_df.columns == docs_df.columns
    assert (20, "  Title\n\nbuy it now\n\n\tend \n") in actual
    assert sorted(actual, key=repr) == sorted(
        ((k, reference_trim(t)) for k, t in rows), key=repr
    )
    assert collect_sorted_rows(
        drop_periodic_runs(documents(spark, [(1, None)])), "text"
    ) == [(None,)]
    assert drop_periodic_runs(documents(spark, [])).collect() == []


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "so  a b a b a\nend"), (2, None)], clashing=True)
    result_df = with_periodic_runs(
        docs_df.selectExpr("*", "1 AS found", "2 AS runs"), min_words=4
    )
    assert result_df.columns == [*docs_df.columns, "found", "runs", "collapsed"]
    assert collect_sorted_rows(result_df, "collapsed", "runs") == [
        ("", []),
        ("so a b end", [(1, 5, 2)]),
    ]
    assert summarise_periodic_runs(documents(spark, [])).collect() == []
