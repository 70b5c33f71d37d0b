"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import uniform
from tastegrid.operators.joins import join_dimensions
from tastegrid.sources.workspace import materialize


def sample_texts(
    labels: DataFrame, docs: DataFrame, sample_size: int, evenly: bool = False
) -> DataFrame:
    """Sample at most `sample_size` rows of `labels` (`doc_id`, `label`) by hash and join their `text`.

    `evenly` stratifies the sample so that labels get roughly equal shares, as long as they have enough rows. Only the
    sampled ids are sorted and broadcast. If an id has several texts, the first in sort order is used.
    """
    strata = materialize(
        labels.withColumn("stratum", F.col("label") if evenly else F.lit(0))
    )
    with_counts = join_dimensions(
        strata, {"stratum": materialize(strata.groupBy("stratum").count())}
    )
    # `turn` approximates a row's rank within its stratum without sorting the stratum.
    candidates = with_counts.withColumn(
        "turn", F.expr(f"{uniform('doc_id')} * count")
    ).filter(F.col("turn") <= sample_size)
    sampled_ids = (
        candidates.orderBy("turn", "label").limit(sample_size).select("doc_id", "label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
