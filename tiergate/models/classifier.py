"""A binary classifier over named categorical features, and its evaluation metrics."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.sources.publication import Snapshot, Transaction
from tiergate.sources.scratch import materialize_with_metrics

Features = Mapping[str, Column]

SCORECARD = "scorecard"

# Feature values are hashed into this many buckets, which bounds model size without dropping values.
BUCKETS_PER_FEATURE = 1 << 16

# Standard deviation of the zero-mean prior on the weights (L2 regularization). Weights of rare
# values stay near the prior regardless of table size, while those of frequent values fit the data.
PRIOR_STDDEV = 0.5

# Up to this many buckets use a map lookup (a linear scan); more use a directly indexed dense array.
_SPARSE_BUCKET_LIMIT = 64
_SCORE_BINS = 10_000

# Weights are rounded because further digits only reflect the solver's summation order.
_DECIMALS = 6


def _hash_bucket(value: Column) -> Column:
    """Hash a value to its bucket. Nulls get a bucket too, so a missing value is also a signal."""
    hashed = F.xxhash64(value.cast("string"), value.isNull())
    return F.pmod(hashed, F.lit(BUCKETS_PER_FEATURE)).cast("int")


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression stored as an intercept and log-odds weights per feature and bucket.

    Buckets unseen in training have zero weight. With no training data the prediction is always 0.5.
    """

    base: float
    points: Mapping[str, Mapping[int, float]]

    @classmethod
    def train(cls, df: DataFrame, features: Features, label: Column) -> Scorecard:
        """Fit the model, aggregating identical examples so the solver sees fewer, weighted rows."""
        indices = (
            _hash_bucket(value) + i * BUCKETS_PER_FEATURE
            for i, value in enumerate(features.values())
        )
        tokens = F.array(*indices).cast("array<string>").alias("has")
        weighted_df, (count, positives) = materialize_with_metrics(
            df.groupBy(tokens, label.cast("int").alias("label")).count(),
            F.sum("count"),
            F.sum(F.col("count") * F.col("label")),
        )
        if not count:
            return cls(0.0, {})
        if positives in (0, count):
            return cls(log((positives + 1) / (count - positives + 1)), {})

        vocabulary = sorted(
            weighted_df.select(F.explode("has")).distinct().toArrow()[0].to_pylist()
        )
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "has", "features")
        regression = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_STDDEV**-2 / count,
            standardization=False,
            tol=1e-4,
        )
        model = regression.fit(encoder.transform(weighted_df))

        feature_names = list(features)
        weights: dict[str, dict[int, float]] = {}
        for token, weight in zip(vocabulary, model.coefficients.toArray(), strict=True):
            feature_index, bucket = divmod(int(token), BUCKETS_PER_FEATURE)
            weights.setdefault(feature_names[feature_index], {})[bucket] = round(
                float(weight), _DECIMALS
            )
        return cls(round(model.intercept, _DECIMALS), weights)

    @classmethod
    def load(cls, snapshot: Snapshot) -> Scorecard:
        """Load a saved model, collecting at most one row per feature and bucket."""
        intercept, weights = 0.0, {}
        for feature, bucket, weight in snapshot.read(SCORECARD).collect():
            if feature is None:
                intercept = weight
            else:
                weights.setdefault(feature, {})[bucket] = weight
        return cls(intercept, weights)

    def save(self, txn: Transaction) -> None:
        """Save the model as a table; the row with a null ``trait`` holds the intercept."""
        records = [{"trait": None, "slot": None, "points": self.base}]
        for feature, weights in self.points.items():
            records += [
                {"trait": feature, "slot": b, "points": w} for b, w in weights.items()
            ]
        fields = [
            ("trait", pa.string()),
            ("slot", pa.int32()),
            ("points", pa.float64()),
        ]
        model_df = txn.spark.createDataFrame(
            pa.Table.from_pylist(records, pa.schema(fields))
        )
        txn.replace(SCORECARD, model_df.hint("rebalance"))

    def chance(self, features: Features) -> Column:
        """Return the positive-class probability as a native, non-null column expression."""
        log_odds = F.lit(self.base)
        for name, weights in sorted(self.points.items()):
            log_odds += F.coalesce(
                _lookup_points(weights, _hash_bucket(features[name])), F.lit(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def _lookup_points(weights: Mapping[int, float], bucket: Column) -> Column:
    if len(weights) <= _SPARSE_BUCKET_LIMIT:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        return F.try_element_at(weight_map, bucket)
    dense_json = json.dumps([weights.get(i, 0) for i in range(BUCKETS_PER_FEATURE)])
    return F.get(F.from_json(F.lit(dense_json), "array<double>"), bucket)


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics on labelled rows. Metrics that are undefined for the data are None."""

    labelled_rows: int
    area_under_roc: float | None
    mean_score: float | None
    positive_share: float | None


def evaluate_classifier(
    scored_df: DataFrame, score_col: str, label: Column
) -> ClassificationMetrics:
    """Evaluate scores against a boolean label, using counts in a fixed number of score bins."""
    bins = (
        scored_df.filter(label.isNotNull())
        .groupBy(F.floor(F.col(score_col) * _SCORE_BINS))
        .agg(F.count_if(label), F.count_if(~label), F.sum(score_col))
        .collect()
    )
    positives = negatives = 0
    concordant_pairs = score_sum = 0.0
    for _, bin_pos, bin_neg, bin_sum in sorted(bins):
        concordant_pairs += bin_pos * (negatives + bin_neg / 2)
        positives = positives + bin_pos
        negatives = negatives + bin_neg
        score_sum = score_sum + bin_sum
    row_count = positives + negatives
    return ClassificationMetrics(
        row_count,
        concordant_pairs / (positives * negatives) if positives and negatives else None,
        score_sum / row_count if row_count else None,
        positives / row_count if row_count else None,
    )
