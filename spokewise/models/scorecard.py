"""Additive scorecard models that score a trip by summing the points for each feature.

All features have low cardinality, so any number of trips aggregates to a bounded table of weighted
feature combinations for MLlib to fit. Scoring is a plain column expression, and the model is saved
as human-readable JSON.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column, calendar, case_when, labels

_CELLS_PER_TASK = 50_000
# Lower bounds of the age buckets. Ages outside this range indicate an implausible birth year.
_AGE_SPLITS = (12, 22, 27, 32, 37, 45, 55, 100)


@dataclass(frozen=True)
class Feature:
    """An expression that maps every trip, even with missing values, to a level in ``[0, levels)``."""

    level: Column
    levels: int

    def unless(self, condition: Column) -> Feature:
        """Return this feature with an extra level for trips that match ``condition``."""
        return Feature(
            F.when(condition, self.levels).otherwise(self.level), self.levels + 1
        )


def encode_categorical(column: ColumnOrName, categories: Sequence) -> Feature:
    """Encode each category as a level, with one extra level for all other values."""
    cases = [
        (as_column(column) == category, level)
        for level, category in enumerate(categories)
    ]
    return Feature(case_when(cases, len(categories)), len(categories) + 1)


def bucketize(column: ColumnOrName, splits: Sequence[float]) -> Feature:
    """Bucket values by ascending ``splits``, with extra levels for underflow, overflow and null."""
    column, overflow_level = as_column(column), len(splits)
    cases = [(column < split, level) for level, split in enumerate(splits)]
    return Feature(
        case_when([(column.isNull(), overflow_level + 1), *cases], overflow_level),
        overflow_level + 2,
    )


def bucketize_log_scale(
    column: ColumnOrName, low: float, high: float, bands: int
) -> Feature:
    """Like ``bucketize``, but with ``bands`` log-spaced buckets between ``low`` and ``high``."""
    bucket = F.width_bucket(
        F.log1p(column), F.lit(math.log1p(low)), F.lit(math.log1p(high)), bands
    )
    return Feature(F.coalesce(bucket.cast("int"), F.lit(bands + 2)), bands + 3)


def build_rider_and_time_features() -> dict[str, Feature]:
    """Build the rider and time features that are available at the start of a trip."""
    return {
        "gender": encode_categorical("gender", list(labels.GENDERS)),
        "age": bucketize(
            F.year("starttime") - F.col("birthyear").cast("double"), _AGE_SPLITS
        ),
        "season": Feature(calendar.season("starttime") - 1, len(labels.SEASONS)),
        "weekend": Feature(calendar.is_weekend("starttime").cast("int"), 2),
        "hour": bucketize(F.hour("starttime"), (5, 10, 16, 20)),
    }


def feature_level_columns(features: Mapping[str, Feature]) -> list[Column]:
    """Return the feature level columns to group the training trips by."""
    return [feature.level.alias(name) for name, feature in features.items()]


@dataclass(frozen=True)
class Scorecard:
    """A linear model with ``points`` per feature level. ``intercept`` is None if it is untrained."""

    intercept: float | None
    points: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Mapping[str, Feature],
        estimator: Estimator,
    ) -> Scorecard:
        """Fit a linear estimator to materialized rows of feature levels, ``label`` and ``weight``."""
        row_count = training_df.count()
        if not row_count:
            return UNTRAINED
        # Deterministic partitioning and row order make the sums, and thus the fit, reproducible.
        partitioned = training_df.repartition(
            math.ceil(row_count / _CELLS_PER_TASK), *features
        )
        model = estimator.fit(
            _one_hot_encode(
                partitioned.sortWithinPartitions(*features, "label"), features
            )
        )

        coefficients = iter(model.coefficients.toArray().round(8).tolist())
        points = {
            name: list(islice(coefficients, feature.levels))
            for name, feature in features.items()
        }
        return cls(round(model.intercept, 8), points)

    def score(self, features: Mapping[str, Feature]) -> Column:
        """Return the sum of the intercept and the points for a trip's feature levels."""
        contributions = (
            F.lit(points)[features[name].level] for name, points in self.points.items()
        )
        return sum(contributions, F.lit(self.intercept).cast("double"))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> Scorecard:
        return cls(**json.loads(text))


UNTRAINED = Scorecard(None, {})


def _one_hot_encode(df: DataFrame, features: Mapping[str, Feature]) -> DataFrame:
    """One-hot encode every level of every feature, including levels absent from the data."""
    for name, feature in features.items():
        df = df.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": feature.levels}}
        )
    encoded_columns = [f"{name}_indicators" for name in features]
    encoder = OneHotEncoder(
        inputCols=list(features), outputCols=encoded_columns, dropLast=False
    )
    assembler = VectorAssembler(inputCols=encoded_columns, outputCol="features")
    return assembler.transform(encoder.fit(df).transform(df))
