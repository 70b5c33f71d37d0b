import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import mixing
from tests.llm.corpora import documents, edge_case_rows, pairs, split_words


def reference_mix_targets(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: (budget - sum(targets.values())) * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


def test_each_source_meets_word_and_document_targets(spark):
    rng = random.Random(2)
    doc_counts = {"Z": 3, "a": 3000, "b": 40, "c": 900, "é": 700, None: 500}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(1, 300), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, None, "odd") for row in edge_case_rows()] + [
        (-1, None, None, "without words")
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = reference_mix_targets(
        sizes, {source: (5, 2, 1)[pos % 3] for pos, source in enumerate(sorted_sources)}
    )

    weighting = mixing.round_robin_weights((5, 2, 1))
    result = mixing.plan_mix(documents(spark, rows), weighting).collect()
    assert pairs(result) == pairs(rows)
    rows_by_source = defaultdict(list)
    for row in result:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        rows_by_source[row.source] += [row] if row.size else []
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 1
        assert (
            len({(row.doc_id, row.text) for row in source_rows if row.taken % row.size})
            <= 1
        )
        assert (
            abs(
                sum(
                    row.taken / row.size - row.target / row.source_size
                    for row in source_rows
                )
            )
            <= 3
        )

    reordered_result = mixing.plan_mix(
        documents(spark, rows[::-1]).repartition(5), weighting
    ).collect()
    assert Counter(reordered_result) == Counter(result)


def test_balanced_sampling_preserves_expected_copies_per_document():
    n_trials = 20_000
    sizes = np.array([1, 5, 5, 5, 40, 300, 7])
    sampling_units = {
        "stratum": np.repeat(np.arange(n_trials), len(sizes)),
        "draw": np.random.default_rng(0).integers(1 << 62, size=n_trials * len(sizes)),
        "size": np.tile(sizes, n_trials),
        "n_rows": np.ones(n_trials * len(sizes), np.int64),
        "copies": np.full(n_trials * len(sizes), 1.3),
    }
    means = (
        mixing._draw_balanced_sample(pa.table(sampling_units), land=True)
        .group_by("size")
        .aggregate([("copies", "mean")])
    )
    assert means["copies_mean"].to_pylist() == pytest.approx([1.3] * 5, abs=0.012)


def test_expanded_mix_matches_planned_word_counts(spark):
    rows = [
        (n, "one two\nthree four five", None, ["x", "y", None, "unwanted"][n % 4])
        for n in range(40)
    ]
    plan_df = mixing.plan_mix(
        documents(spark, rows),
        mixing.weights_by_source({"x": 63, "y": 30, None: 7}),
        share=0.5,
    )
    word_counts = Counter()
    for row in mixing.expand_mix(plan_df).collect():
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"x": 63, "y": 30, None: 7}
