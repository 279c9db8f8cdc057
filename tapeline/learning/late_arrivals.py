"""Predict the probability that a trade reaches the Kafka topic too late for the watermark."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import to_micros, micros_between
from tapeline.operators.metrics import WATERMARK_DELAY
from tapeline.scaling.scratch import materialize_with_metrics, scratch_scope

# The model's categorical features, as SQL expressions.
FEATURE_EXPRESSIONS = {
    "source": "source",
    "broker": "broker",
    "exchange": "exchange",
    "side": "side",
    "quantity_digits": "length(string(quantity))",
}

_NUM_FEATURES = 1 << 14
# L2 regularization strength, in units of trades. Prevents extreme coefficients for rare values.
_REGULARIZATION = 2.0


def is_late_arrival(delay: timedelta = WATERMARK_DELAY) -> Column:
    """Return whether a trade's Kafka timestamp is at least ``delay`` after its event time."""
    return micros_between("trade_timestamp", "kafka_timestamp") >= to_micros(delay)


@dataclass(frozen=True)
class LatenessModel:
    """Logistic regression on trade features, or a constant if fitted on empty or one-class data.

    Each feature value is hashed to one of a fixed number of ``weights``, which are summed into the
    log-odds. This keeps the model size constant and also handles null and unseen values.
    """

    late_share: float
    intercept: float = 0.0
    weights: Sequence[float] = field(default=(), repr=False)

    @classmethod
    @scratch_scope()
    def fit(
        cls, trades: DataFrame, delay: timedelta = WATERMARK_DELAY
    ) -> LatenessModel:
        """Fit on counts grouped by features and label, so the trades are scanned only once."""
        label = is_late_arrival(delay).cast("double").alias("label")
        counts = trades.groupBy(
            F.array(*_feature_terms()).alias("terms"), label
        ).count()
        metrics = [F.sum("count"), F.sum(F.col("count") * F.col("label"))]
        training_data, (total, num_late) = materialize_with_metrics(counts, metrics)
        if not total or num_late in (0, total):
            return cls(num_late / total if total else 0.0)
        hasher = HashingTF(
            numFeatures=_NUM_FEATURES, inputCol="terms", outputCol="features"
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION / total,
            standardization=False,
            tol=1e-4,
        )
        model = estimator.fit(hasher.transform(training_data))
        return cls(
            num_late / total, model.intercept, model.coefficients.toArray().tolist()
        )

    def score(self, trades: DataFrame) -> DataFrame:
        """Add ``late_chance`` using a plain column expression, which also works on streams."""
        if not self.weights:
            return trades.withColumn("late_chance", F.lit(self.late_share))
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        log_odds = self.intercept + sum(
            F.get(weights, hash_feature_index(term)) for term in _feature_terms()
        )
        return trades.withColumn("late_chance", 1 / (1 + F.exp(-log_odds)))


def hash_feature_index(term: Column, num_features: int = _NUM_FEATURES) -> Column:
    """Return the index ``HashingTF`` assigns to a long term. Both use the same MurmurHash3."""
    return F.pmod(F.hash(term), F.lit(num_features))


def _feature_terms() -> list[Column]:
    """Return a 64-bit hash of each feature's name and value."""
    return [
        F.xxhash64(F.lit(name), F.expr(expr))
        for name, expr in FEATURE_EXPRESSIONS.items()
    ]
