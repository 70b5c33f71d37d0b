import random
import re

import numpy as np
import pytest

from tastegrid.llm import decontamination
from tests.llm.corpora import documents, edge_case_rows, pairs, generate_text, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def longest_matches(words, item_id, item_words):
    for start in (start for start, word in enumerate(words) if word in item_words):
        for item_start in range(len(item_words)):
            if start and item_start and words[start - 1] == item_words[item_start - 1]:
                continue
            is_equal = [
                doc_word == item_word
                for doc_word, item_word in zip(
                    words[start : start + len(item_words)], item_words[item_start:]
                )
            ]
            if (length := [*is_equal, False].index(False)) >= min(10, len(item_words)):
                yield start, length, (
                    None if item_id is None else str(item_id)
                ), item_start


def maximal_overlaps(overlaps):
    """Return the overlaps not contained in a longer one, breaking ties by item ID and then item offset."""
    maximal = []
    for overlap in sorted(
        overlaps,
        key=lambda match: (match[0], -match[1], match[2] is None, match[2], match[3]),
    ):
        if not any(
            start <= overlap[0] and sum(overlap[:2]) <= start + length
            for start, length, _, _ in maximal
        ):
            maximal.append(overlap)
    return maximal


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_overlaps_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", block_bytes)
    rng = random.Random(3)
    question = generate_text("question", 30).split()
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[15:])),
        (2, "Who, ME?"),
        (2, "Who, ME?"),
        (3, "la " * 12),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, generate_text("unnamed", 12)),
        (6, " ".join(rng.choices("01", k=60))),
    ]
    rows = [
        (n, f"{generate_text(n, 5)} {'; '.join(question[n : n + 8 + n])}")
        for n in range(12)
    ]
    rows += [
        (20, "who\nme"),
        (21, "who"),
        (22, "me"),
        (23, "LA " * 30),
        (24, generate_text("unnamed", 12)),
    ]
    rows += [
        (25, " ".join(rng.choices("01", k=400))),
        (26, " ".join(question * 2)),
        *edge_case_rows(),
    ]
    items += [(100 + n, " ".join(rng.choices("ab", k=4 + 2 * n))) for n in range(20)]
    rows += [(100 + n, " ".join(rng.choices("ab", k=10 * n))) for n in range(20)]

    docs = documents(spark, rows)
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    result = decontamination.find_overlaps(docs, benchmark_df).collect()
    assert pairs(result) == pairs(rows)
    for row in result:
        words = tokenize(row.text)
        expected = {
            match
            for item_id, text in items
            for match in longest_matches(words, item_id, tokenize(text))
        }
        assert list(map(tuple, row.matches)) == maximal_overlaps(expected)
        assert row.n_words == len(words)
        assert row.n_hit == len(
            {
                start + offset
                for start, length, _, _ in expected
                for offset in range(length)
            }
        )
        assert row.item_ids == sorted(
            {item_id for _, _, item_id, _ in expected} - {None}
        )
    assert ["10", "9"] in [row.item_ids for row in result]
    clean_rows = decontamination.drop_contaminated(docs, benchmark_df).collect()
    assert pairs(clean_rows) == pairs(row for row in result if not row.matches)


def test_template_shared_by_many_items_yields_one_match_per_occurrence(spark):
    template = generate_text("template", 14)
    items = [(n, f"{template} {generate_text(n, 12)}") for n in range(5000)]
    text = " ".join([*(f"{template} {n}" for n in range(20_000)), items[77][1]])
    [row] = decontamination.find_overlaps(
        documents(spark, [(1, text)]), create_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert list(map(tuple, row.matches)) == [
        *((15 * n, 14, "0", 0) for n in range(20_000)),
        (300_000, 26, "77", 0),
    ]
    assert (
        row.item_ids == sorted(map(str, range(5000))) and row.n_hit == 20_000 * 14 + 26
    )


def test_text_item_pairs_are_deduplicated_across_batches(monkeypatch):
    monkeypatch.setattr(decontamination, "PAIRS_PER_STEP", 5)
    texts, windows, items = np.random.default_rng(0).integers(12, size=(3, 60))
    item_windows = np.arange(60) % 12
    expected = {
        (text, item)
        for text, window in zip(texts, windows)
        for item in items[item_windows == window]
    }
    assert list(
        zip(
            *decontamination._find_text_item_pairs(
                (texts, windows), (item_windows, items)
            )
        )
    ) == sorted(expected)


@pytest.mark.parametrize(("items", "kept"), [([], [1, 2, 3]), ([(1, "b c")], [2, 3])])
def test_drops_only_contaminated_documents(spark, items, kept):
    docs = documents(spark, [(1, "a b c"), (2, "c b a"), (3, None)])
    clean_df = decontamination.drop_contaminated(
        docs, create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert (
        clean_df.columns == docs.columns
        and sorted(row.doc_id for row in clean_df.collect()) == kept
    )
