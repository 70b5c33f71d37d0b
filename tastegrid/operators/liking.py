"""Predict the probability that a user likes an item by logistic regression on factor model scores and rating biases."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.baselines import fit_biases
from tastegrid.operators.cleaning import MAX_STARS, MIN_STARS
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import SIDES
from tastegrid.sources.workspace import materialize, materialize_with_metrics

# The biases matter more when the score is missing, so each gets an interaction term for that case.
FEATURE_EXPRESSIONS = {
    "score": "coalesce(saved_score, 0)",
    "unscored": "double(saved_score is null)",
    "user_bias": "user_bias",
    "item_bias": "item_bias",
    "unscored_user_bias": "if(saved_score is null, user_bias, 0)",
    "unscored_item_bias": "if(saved_score is null, item_bias, 0)",
}
# Round weights for reproducibility: the order in which tasks sum gradients only affects later digits.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LikeModel:
    """Holds each id's `features` and `bias` (both nullable) and the regression weights for `FEATURE_EXPRESSIONS`."""

    traits: FactorModel
    intercept: float
    weights: dict[str, float]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `saved_score` (null if either vector is missing) and `probability` (set for every pair)."""
        terms = (
            weight * F.expr(FEATURE_EXPRESSIONS[name])
            for name, weight in self.weights.items()
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return _with_model_features(pairs, self.traits).select(
            *pairs.columns, "saved_score", probability.alias("probability")
        )


def fit_like_model(
    examples: DataFrame, history: DataFrame, saved_model: FactorModel
) -> LikeModel:
    """Fit a classifier for the `liked` label of `examples`, using valid history and a factor model that predate them."""
    clamped = history.withColumn(
        "rating", F.expr(f"least(greatest(rating, {MIN_STARS}), {MAX_STARS})")
    )
    biases = fit_biases(
        materialize(clamped), iterations=3, regularization=0.0, prior_weight=1.5
    ).biases
    joined = (
        saved_model.factors[side].join(biases[side].drop("n_ratings"), side.id, "full")
        for side in SIDES
    )
    feature_model = FactorModel(*map(materialize, joined), saved_model.rank)

    feature_columns = (
        f"{expression} as {name}" for name, expression in FEATURE_EXPRESSIONS.items()
    )
    train = _with_model_features(examples, feature_model).selectExpr(
        "double(liked) as label", *feature_columns
    )
    train, label_counts = materialize_with_metrics(
        train, liked=F.expr("count_if(label = 1)"), others=F.expr("count_if(label = 0)")
    )
    if not all(label_counts.values()):
        return LikeModel(
            feature_model,
            math.log((label_counts["liked"] + 1) / (label_counts["others"] + 1)),
            {},
        )
    assembled = VectorAssembler(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(train)
    classifier = LogisticRegression(regParam=1e-4).fit(assembled)
    weights = classifier.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    return LikeModel(
        feature_model,
        round(classifier.intercept, _WEIGHT_DECIMALS),
        dict(zip(FEATURE_EXPRESSIONS, weights)),
    )


def _with_model_features(pairs: DataFrame, feature_model: FactorModel) -> DataFrame:
    dimensions = {
        side.id: table.selectExpr(
            side.id, f"features as {side.kind}_vector", f"bias as {side.kind}_bias"
        )
        for side, table in feature_model.factors.items()
    }
    enriched = join_dimensions(pairs, dimensions, "left").fillna(
        0, ["user_bias", "item_bias"]
    )
    return enriched.withColumn("saved_score", feature_model.prediction())
