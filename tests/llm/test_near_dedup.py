import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from tastegrid.llm import near_dedup
from tastegrid.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    pairs,
    generate_text,
    split_words,
)


def extract_shingles(text, length):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_clusters(rows, length):
    shingles = {row: extract_shingles(row[1], length) for row in rows}
    clusters = {row: {row} for row in shingles}
    for left, right in combinations(shingles, 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    member_ids = {
        row: {doc_id for doc_id, _ in cluster} - {None}
        for row, cluster in clusters.items()
    }
    return {
        row: (len(shingles[row]), min(member_ids[row], default=None))
        for row in shingles
    }


@pytest.mark.parametrize(("length", "tile_side"), [(2, 2000), (5, 1 << 17)])
def test_clusters_match_brute_force(spark, monkeypatch, length, tile_side):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", tile_side)
    rng = random.Random(length)
    original = generate_text("original", 200)
    chain_words = generate_text("chain", 600).split()
    texts = [
        apply_random_edits(original, rng.randint(0, 36 // length), rng)
        for _ in range(80)
    ]
    # Add near-duplicates of the heavily edited copies: neither text in such a pair matches its bucket's representative.
    texts += [apply_random_edits(text, 16 // length, rng) for text in texts]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 8)]
    texts += [original] * 20 + [
        original.upper(),
        "one",
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
    ]
    texts += [
        " ".join(f"w{n}" for n in range(n_shingles + length - 1))
        for n_shingles in (100, 80, 63)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, original), *edge_case_rows()]
    expected = brute_force_clusters(rows, length)

    result = mark_near_duplicates(
        documents(spark, rows), SimilaritySettings(length)
    ).collect()
    assert pairs(result) == pairs(rows)
    for row in result:
        assert (row.n_shingles, row.component_id) == expected[row.doc_id, row.text]
        assert row.kept == (row.doc_id == row.component_id)


def test_finds_duplicate_pairs_dissimilar_to_bucket_representative(spark, monkeypatch):
    """With zero MinHash values per half key, all texts have the same keys and share one LSH bucket."""
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 400)
    rows = [
        (2 * n + variant, generate_text(n, 100 + variant))
        for n in range(10)
        for variant in (0, 1)
    ]
    result = mark_near_duplicates(
        documents(spark, rows), SimilaritySettings(n_half_keys=2, hashes_per_half_key=0)
    ).collect()
    assert {row.doc_id: row.component_id for row in result} == {
        n: n - n % 2 for n in range(20)
    }


def test_finds_all_duplicates_in_large_bucket_with_mixed_set_sizes(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 300)
    # Word counts (shared, first text only, second text only) for pairs exactly at and just below the Jaccard threshold.
    overlaps = [
        (40, 0, 10),
        (40, 5, 5),
        (40, 3, 7),
        (8, 1, 1),
        (400, 50, 50),
        (40, 0, 11),
        (40, 5, 6),
        (400, 51, 50),
    ]
    texts = [
        " ".join(
            [f"{pair}-{n}" for n in range(n_shared)]
            + [f"{pair}-{side}-{n}" for n in range(n_unique)]
        )
        for pair, (n_shared, *unique_counts) in enumerate(overlaps * 3)
        for side, n_unique in enumerate(unique_counts)
    ]
    rng = random.Random(0)
    vocabulary = generate_text("pool", 30).split()
    texts += [
        " ".join(rng.sample(vocabulary, rng.randint(20, 28)))
        + f" {generate_text(n, n % 4)}"
        for n in range(60)
    ]
    rows = list(enumerate(texts))

    result = mark_near_duplicates(
        documents(spark, rows),
        SimilaritySettings(1, n_half_keys=2, hashes_per_half_key=0),
    ).collect()
    assert {
        row[:2]: (row.n_shingles, row.component_id) for row in result
    } == brute_force_clusters(rows, 1)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 2000)
    tile_row_counts = []
    original_cut_into_tiles = near_dedup._cut_into_tiles

    def spy_cut_into_tiles(strips_df):
        tiles_df = original_cut_into_tiles(strips_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_cut_into_tiles", spy_cut_into_tiles)
    pages = [
        f"{generate_text('template', 170)} {generate_text(n, 30)}" for n in range(300)
    ]
    rows = list(enumerate(pages + [f"{page} more" for page in pages[:50]]))
    result = mark_near_duplicates(documents(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in result} == {
        n: n % 300 for n in range(350)
    }
    assert tile_row_counts == [0]


def test_false_negative_rate_at_threshold_matches_prediction():
    low_recall_settings = SimilaritySettings(shingle_words=1, n_half_keys=8)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size))
        for pair in range(500)
        for size in (100, 80)
    ]
    keys = low_recall_settings.half_keys(
        *low_recall_settings.shingles(pa.array(texts)), len(texts)
    ).reshape(500, 2, -1)
    missed = (keys[:, 0] == keys[:, 1]).sum(axis=1) < 2
    assert missed.mean() == pytest.approx(
        low_recall_settings.miss_probability(0.8), abs=0.04
    )
    assert SimilaritySettings().miss_probability(0.8) < 1e-4


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("text", 100)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, None),
        (6, None),
        (7, generate_text("other", 9)),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ) == [3, 5, 6, 7]
