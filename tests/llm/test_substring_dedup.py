import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import substring_dedup
from tastegrid.llm.words import VERBATIM, Words
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    pairs,
    generate_text,
    split_words,
)


def hash_windows(text, window):
    words = split_words(text)
    return [
        hash(tuple(words[start : start + window]))
        for start in range(len(words) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "hot_from"), [(35, 500), (35, 10), (6, 10), (1, 500)]
)
def test_substring_dedup_matches_brute_force(spark, monkeypatch, window, hot_from):
    monkeypatch.setattr(substring_dedup, "MIN_HOT_OCCURRENCES", hot_from)
    passage = generate_text("passage", 90)
    rng = random.Random(1)
    rows = [
        (n, f"{generate_text(n, n)} {passage}\n{generate_text(-n, 40)}")
        for n in range(40)
    ]
    rows += [
        (50 + n, "\t".join(passage.split()[n : n + length]))
        for n, length in enumerate((34, 35, 36))
    ]
    rows += [
        (60, "la " * 500),
        (61, f"{generate_text('own', 40)} and {generate_text('own', 40)}"),
        (62, passage.upper()),
    ]
    rows += [(70 + n, " ".join(rng.choices("01", k=300))) for n in range(3)]
    rows += [
        row for row in edge_case_rows() if hot_from == 500 or len(row[1] or "") < 1000
    ]
    hash_counts = Counter(
        window_hash for _, text in rows for window_hash in hash_windows(text, window)
    )

    result = substring_dedup.remove_repeated_passages(
        documents(spark, rows), window
    ).collect()
    assert pairs(result) == pairs(rows)
    for row in result:
        starts = [
            start
            for start, window_hash in enumerate(hash_windows(row.text, window))
            if hash_counts[window_hash] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        words = split_words(row.text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert row.kept_text == " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed_positions
        )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, 20)} {generate_text('everywhere', 30)} {generate_text(f'after {n}', 20)}"
        for n in range(2000)
    ]
    hot_ngrams = substring_dedup._find_hot_ngrams(
        documents(spark, list(enumerate(texts))), 35, bytes_per_bucket=0
    )
    _, buckets, _, _ = substring_dedup._TextSegmenter(35, 50, hot_ngrams).strands(
        Words.of(pa.array(texts), VERBATIM)
    )
    bucket_sizes = np.bincount(buckets.astype(np.int64))
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()
