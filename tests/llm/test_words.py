import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm.rows import slice_by_size
from tastegrid.llm.sieve import Sieve
from tastegrid.llm.suffix_arrays import build_suffix_array
from tastegrid.llm.words import VERBATIM, Words, hash_ngrams
from tests.llm.corpora import split_words

TEXTS = st.lists(st.none() | st.text("aaab é😀\x00 \n\v", max_size=60), max_size=6)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_tokenization_yields_correct_words_offsets_and_distinct_hashes(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], VERBATIM)
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    starts, ends = words.code_points(np.stack([words.starts, words.ends]), words.owners)
    assert [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.owners, starts, ends)
    ] == expected

    ngram_starts, _ = words.gram_starts(2)
    phrases = words.phrases(ngram_starts, ngram_starts + 2)
    hashes = hash_ngrams(words.hashes(), ngram_starts, 2)
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 1 << 20]), max_size=80), st.integers(1, 12)
)
def test_suffixes_are_sorted_to_the_given_depth(values, depth):
    tokens = np.array(values + [0] * depth, np.int32)
    suffixes = build_suffix_array(tokens, depth)
    assert sorted(suffixes) == np.flatnonzero(tokens).tolist()
    prefixes = [tokens[start : start + depth].tolist() for start in suffixes]
    assert prefixes == sorted(prefixes)


def test_slices_cover_all_rows_within_size_and_count_limits():
    slices = slice_by_size(np.array([2, 2, 9, 0, 0, 0, 0, 1]), max_size=4, max_count=3)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) as hash")
    might_contain = Sieve.of(hashes_df.filter("id < 10000"), "hash").passes(
        np.asarray(hashes_df.toArrow()["hash"])
    )
    assert might_contain[:10_000].all() and might_contain[10_000:].mean() < 0.01


def test_saturated_bloom_filter_rejects_most_frequent_excluded_hashes(
    spark, monkeypatch
):
    monkeypatch.setattr("tastegrid.llm.sieve.N_CELLS", 1)
    monkeypatch.setattr("tastegrid.llm.sieve.N_EXCEPTIONS", 300)
    hashes_df = spark.range(2000).selectExpr("id as frequency", "xxhash64(id) as hash")
    saturated_filter = Sieve.of(hashes_df.filter("frequency < 1000"), "hash")
    bloom_filter = saturated_filter.without(
        hashes_df.filter("frequency >= 1000"), "hash", "frequency"
    )
    assert (
        bloom_filter.passes(np.asarray(hashes_df.toArrow()["hash"])).tolist()
        == [True] * 1700 + [False] * 300
    )
