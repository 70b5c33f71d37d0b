import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tastegrid.llm import language_id, quality, queries
from tests.llm.corpora import documents, edge_case_rows, pairs, generate_text, create_df

# Synthetic languages with real language codes: two closely related pairs, and one outside every listed family.
SYLLABLES = {
    "da": ("sk", "ov", "en", "ge", "ar", "lø"),
    "sv": ("sk", "ov", "en", "ge", "ar", "lö"),
    "es": ("la", "mi", "co", "ta", "ri", "ña"),
    "pt": ("la", "mi", "co", "ta", "ri", "ão"),
    "ja": ("か", "の", "は", "に"),
}


def accuracy(predictions_df, labels_df, prediction_col, label_col):
    held_out_df = predictions_df.filter("held_out").join(labels_df, "doc_id")
    return held_out_df.agg(
        F.avg((F.col(prediction_col) == F.col(label_col)).cast("int"))
    ).first()[0]


def test_language_id_is_accurate_on_held_out_documents_without_label_leakage(
    spark, typical_dir, tmp_path
):
    docs = queries.read_table(spark, typical_dir, "documents")
    result = queries.document_languages(spark, typical_dir)
    assert accuracy(result, docs, "lang_pred", "lang") >= 0.98
    rows = sorted(result.collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )

    mislabelled_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    mislabelled_df.withColumn("source", F.lit("one")).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.document_languages(spark, str(tmp_path)).collect()) == rows


def test_distinguishes_similar_languages_within_a_family(spark):
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    model = language_id.fit(
        documents(spark, rows[:200] + edge_case_rows()), sample_size=150
    )
    families = [
        [model.languages[code] for code in classifier.candidates]
        for classifier in model.within_family
    ]
    assert families == [["ja"], ["da", "sv"], ["es", "pt"]]

    mostly_spanish = (
        -1,
        f"{rows[0][1]} {generate_text(1, 3000, SYLLABLES['es'])}",
        "es",
    )
    test_rows = [
        *rows[200:],
        mostly_spanish,
        (-2, "12 + 3 😀", "und"),
        (-3, None, "und"),
        (-4, "", "und"),
        *edge_case_rows(),
    ]
    result = language_id.identify_language(documents(spark, test_rows), model).collect()
    assert pairs(result) == pairs(test_rows)
    assert all(
        0 <= row.score <= 1 and row.lang in (None, row.lang_pred) for row in result
    )


def test_chunked_feature_extraction_preserves_all_ngrams(monkeypatch):
    texts = pa.array(
        [generate_text(1, 200), "", None, "İ a", generate_text(2, 50, SYLLABLES["ja"])]
    )
    unchunked_features = language_id._extract_features(texts)
    monkeypatch.setattr(language_id, "_BYTES_PER_STEP", 7)
    assert unchunked_features.any() and np.array_equal(
        language_id._extract_features(texts), unchunked_features
    )


def test_language_id_handles_single_language_and_empty_training_sets(spark):
    docs = documents(
        spark, [(1, "some words", "en"), (2, "123", "de"), (3, "other words")]
    )
    for train_df, expected in (
        (docs, ["en", "und", "en"]),
        (docs.limit(0), ["und"] * 3),
    ):
        model = language_id.fit(train_df)
        assert [
            row.lang_pred
            for row in sorted(language_id.identify_language(docs, model).collect())
        ] == expected
        assert sorted(
            row.doc_id
            for row in language_id.filter_by_language_score(docs, model).collect()
        ) == [1, 3]


def test_quality_model_is_accurate_on_held_out_documents_without_label_leakage(
    spark, typical_dir, tmp_path
):
    labels_df = queries.read_table(spark, typical_dir, "labels")
    result = queries.quality_scores(spark, typical_dir)
    assert accuracy(result, labels_df, "predicted", "quality") >= 0.97

    mislabelled_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    )
    mislabelled_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, typical_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        result.collect()
    )


def test_pairwise_term_learns_interaction_that_main_effects_miss():
    features = np.random.default_rng(0).uniform(-1, 1, size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def compute_held_out_accuracy(n_pairs):
        model = quality.QualityModel.learn(
            features[:3000], labels[:3000], quality.BoostingSettings(n_pairs=n_pairs)
        )
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)][:n_pairs]
        return np.mean(
            (model.log_odds(model.bins(features[3000:])) > 0) == labels[3000:]
        )

    assert compute_held_out_accuracy(0) < 0.6 and compute_held_out_accuracy(1) > 0.95


def test_quality_scoring_handles_edge_case_texts_and_labels(spark):
    docs = documents(spark, edge_case_rows())
    label_rows = [
        (9001, 0),
        (9002, 0),
        (9004, 1),
        (9004, 1),
        (9005, 1),
        (9006, None),
        (None, 1),
        (1, 1),
        (9007, 7),
    ]
    labels_df = create_df(spark, label_rows, "doc_id bigint, quality int")
    result = quality.score(docs, quality.fit(docs, labels_df)).collect()
    assert pairs(result) == pairs(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    assert {
        row.doc_id: row.predicted for row in result if row.doc_id in (9001, 9004)
    } == {9001: 0, 9004: 1}
    assert {
        row.score
        for row in quality.score(docs, quality.fit(docs, labels_df.limit(0))).collect()
    } == {0.5}
