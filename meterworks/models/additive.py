"""Additive models over categorical factors: an intercept plus one learned effect per factor."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders

# Regularization strength: shrink each effect towards zero as if this many extra rows had shown no effect.
_PRIOR_ROWS = 5


class Factor(NamedTuple):
    """A categorical feature whose ``level`` column holds an index in ``[0, levels)``."""

    level: Column
    levels: int


def bucketize(value: Column, min_value: int, max_value: int) -> Factor:
    """Bucket a value by its floor, clamped to ``[min_value, max_value]``."""
    level = (
        F.least(F.greatest(F.floor(value), F.lit(min_value)), F.lit(max_value))
        - min_value
    )
    return Factor(level.cast("int"), max_value - min_value + 1)


def crossed(first: Factor, second: Factor) -> Factor:
    """Return the feature cross of two factors, with one level per combination of their levels."""
    return Factor(
        first.level * second.levels + second.level, first.levels * second.levels
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Unseen levels have no effect, and ``base`` is ``None`` if the training set was empty."""

    base: float | None
    effects: Mapping[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, factors: Mapping[str, Factor]
    ) -> "AdditiveModel":
        """Fit a ridge regression using the normal equations, which avoids iterative passes over the data."""
        # Declaring the number of levels saves the encoder a pass and reserves slots for unseen levels.
        level_cols = [
            factor.level.alias(
                name,
                metadata={"ml_attr": {"type": "nominal", "num_vals": factor.levels}},
            )
            for name, factor in factors.items()
        ]
        train_df = df.select(*level_cols, target.alias("label"))
        row_count = train_df.count()
        if not row_count:
            return cls(None, {})
        encoded_cols = [f"{name}_encoded" for name in factors]
        encoder = OneHotEncoder(
            inputCols=list(factors), outputCols=encoded_cols, dropLast=False
        ).fit(train_df)
        assembler = VectorAssembler(inputCols=encoded_cols, outputCol="features")
        regression = LinearRegression(
            solver="normal", regParam=_PRIOR_ROWS / row_count, standardization=False
        )
        model = regression.fit(assembler.transform(encoder.transform(train_df)))
        weights = iter(model.coefficients.toArray().tolist())
        return cls(
            model.intercept,
            {
                name: [next(weights) for _ in range(f.levels)]
                for name, f in factors.items()
            },
        )

    def predict(self, factors: Mapping[str, Factor]) -> Column:
        """Return the prediction as a column expression, so scoring needs neither a join nor a UDF."""
        prediction = F.lit(self.base).cast("double")
        for name, effects in self.effects.items():
            effects_array = F.expr(
                f"array({', '.join(f'{effect!r}D' for effect in effects)})"
            )
            prediction += F.get(effects_array, factors[name].level)
        return prediction

    def save(self, spark: SparkSession, path: str) -> None:
        folders.write_json_atomic(
            spark, path, {"base": self.base, "effects": dict(self.effects)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        return cls(**folders.read_json(spark, path))
