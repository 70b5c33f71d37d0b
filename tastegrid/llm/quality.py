"""An interpretable quality classifier: an additive model with pairwise interactions (Lou et al. 2012, 2013).

The log-odds that a text is high quality are a sum of lookup table entries, with one table per feature and one for each
of a few feature pairs. The tables are trained by cyclic gradient boosting, fitting a shallow tree to each term in turn.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import to_matrix, to_vectors
from tastegrid.llm import text_features
from tastegrid.llm.rows import apply_chunked_udf, with_struct_fields
from tastegrid.llm.samples import sample_texts

_N_BINS = 64
# Each cell of an interaction table covers this many bins of each feature.
_BINS_PER_PAIR_CELL = 4
# Shrinks the values of leaves with few examples or only confidently predicted ones.
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training uses at most `sample_size` labelled documents, sampled by hash."""

    sample_size: int = 20_000
    n_cycles: int = 60
    learning_rate: float = 0.05
    n_pairs: int = 8


@dataclass(frozen=True)
class QualityModel:
    """Bin edges for each feature and a log-odds table for each term (intercept, main effect or interaction)."""

    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def learn(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "QualityModel":
        """Fit the main effects, rank all feature pairs by the gain of one split per feature, then fit the top pairs."""
        quantiles = np.arange(1, _N_BINS) / _N_BINS
        edges = [_quantile_bin_edges(column, quantiles) for column in features.T]
        model = cls(
            edges,
            {
                (): np.array(
                    np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
                )
            },
        )
        bins = model.bins(features)
        model._boost(
            [(feature,) for feature in range(len(bins))], bins, labels, settings
        )

        probabilities = _logistic(model.log_odds(bins))
        pairs = combinations(range(len(bins)), 2)
        gains = {
            pair: _fit_interaction_tree(
                _build_histogram(pair, _cell_indices(pair, bins), labels, probabilities)
            )[0]
            for pair in pairs
        }
        model._boost(
            sorted(gains, key=gains.get, reverse=True)[: settings.n_pairs],
            bins,
            labels,
            settings,
        )
        return model

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Compute each example's log-odds by summing its table entries."""
        return sum(
            table.ravel()[_cell_indices(term, bins)]
            for term, table in self.tables.items()
        )

    def predict(self, texts: pa.Array) -> dict:
        """Predict the `score` of each text in a chunk."""
        return {
            "score": _logistic(
                self.log_odds(self.bins(text_features.extract_features(texts)))
            )
        }

    def _boost(
        self,
        terms: list[tuple[int, ...]],
        bins: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings,
    ) -> None:
        log_odds = self.log_odds(bins)
        cells = {term: _cell_indices(term, bins) for term in terms}
        for term in terms * settings.n_cycles:
            histogram = _build_histogram(term, cells[term], labels, _logistic(log_odds))
            update = settings.learning_rate * (
                _fit_tree(histogram, depth=2)
                if len(term) == 1
                else _fit_interaction_tree(histogram)[1]
            )
            self.tables[term] = self.tables.get(term, 0) + update
            log_odds += update.ravel()[cells[term]]


def fit(
    docs: DataFrame, labels: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Null ids and other label values are ignored. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.filter("quality in (0, 1)").selectExpr(
        "doc_id", "int(quality) as label"
    )
    sample = sample_texts(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        docs,
        settings.sample_size,
    )
    featurized = with_struct_fields(
        sample,
        apply_chunked_udf(_extract_feature_vectors, "values array<double>", "text"),
    ).drop("text")
    examples = featurized.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    features = to_matrix(examples["values"], len(text_features.FEATURE_NAMES))
    return QualityModel.learn(features, np.asarray(examples["label"]), settings)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`). Reads only `text`.

    Null and empty texts are scored normally, with all features 0. Duplicate rows get the same result. Null ids and
    other columns pass through; empty input gives empty output.
    """
    scored = with_struct_fields(
        docs, apply_chunked_udf(model.predict, "score double", "text")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_feature_vectors(texts: pa.Array) -> dict:
    return {"values": to_vectors(text_features.extract_features(texts))}


def _quantile_bin_edges(column: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Compute bin edges near the quantiles, each at the midpoint of two observed values."""
    distinct = np.unique(column)
    if len(distinct) < 2:
        return np.empty(0)
    lower_indices = np.searchsorted(
        distinct, np.quantile(column, quantiles, method="lower")
    ).clip(max=len(distinct) - 2)
    return np.unique((distinct[lower_indices] + distinct[lower_indices + 1]) / 2)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _table_shape(term: tuple[int, ...]) -> tuple[int, ...]:
    return (
        (_N_BINS,) if len(term) == 1 else (_N_BINS // _BINS_PER_PAIR_CELL,) * len(term)
    )


def _cell_indices(term: tuple[int, ...], bins: np.ndarray) -> np.ndarray:
    """Return each example's index into the flattened table of a term."""
    cells = np.zeros(bins.shape[1], np.int64)
    for feature, axis_size in zip(term, _table_shape(term)):
        cells = cells * axis_size + bins[feature] // (_N_BINS // axis_size)
    return cells


def _build_histogram(
    term: tuple[int, ...],
    cells: np.ndarray,
    labels: np.ndarray,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Sum the residuals and log-loss Hessians for each cell of a term's table."""
    residuals = labels - probabilities
    hessians = probabilities * (1 - probabilities)
    sums = [
        np.bincount(cells, weights, np.prod(_table_shape(term)))
        for weights in (residuals, hessians)
    ]
    return np.reshape(sums, (2, *_table_shape(term)))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value of each bin."""
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _leaf_value(histogram.sum(axis=1)))
    prefix_sums = histogram.cumsum(axis=1)
    split = 1 + np.argmax(
        _gain(prefix_sums[:, :-1]) + _gain(prefix_sums[:, -1:] - prefix_sums[:, :-1])
    )
    return np.append(
        _fit_tree(histogram[:, :split], depth - 1),
        _fit_tree(histogram[:, split:], depth - 1),
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each feature of a pair. Return its gain and the leaf value of each cell."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    top_sums = prefix_sums[:, :, -1:]
    left_sums = prefix_sums[:, -1:, :]
    totals = prefix_sums[:, -1:, -1:]
    quadrants = [
        prefix_sums,
        top_sums - prefix_sums,
        left_sums - prefix_sums,
        totals - top_sums - left_sums + prefix_sums,
    ]
    gains = sum(map(_gain, quadrants))
    split_row, split_column = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, split_row, split_column]) for quadrant in quadrants]
    )
    row_indices, column_indices = np.indices(gains.shape)
    return (
        gains[split_row, split_column],
        leaf_values[2 * (row_indices > split_row) + (column_indices > split_column)],
    )
