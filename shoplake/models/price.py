"""Predict prices from category, stock and season.

Categories are target-encoded by their price quartiles, stored in a DataFrame because categories are
free text. A linear regression on stock and season predicts the log ratio of a price to its category
median, subject to the ``PriceLimits`` saved with the model.
"""

from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.operators.quantiles import QUARTILE_NUMBERS, quartiles
from shoplake.runtime import checkpoint
from shoplake.sources.output import OutputFolder

MODEL_NAME = "price_model"


@dataclass(frozen=True)
class PriceLimits:
    """Bounds that limit the influence of outliers without dropping rows. Set a bound to infinity to disable it.

    Stock is clipped to between 0 and ``ample_stock``. During training, the natural log of the ratio of
    price to category median is clipped to +/- ``max_log_ratio``. If ``within_quartiles`` is set,
    predictions are clipped to the category's interquartile range.
    """

    ample_stock: float = 200.0
    max_log_ratio: float = 1.5
    within_quartiles: bool = True


DEFAULT_LIMITS = PriceLimits()


@dataclass(frozen=True)
class PriceModel:
    """Price regression. ``encoding`` holds per-category quartiles; ``overall`` is the fallback for unseen categories."""

    version: str
    encoding: DataFrame
    overall: dict[str, float | None]
    intercept: float
    weights: dict[str, float]
    limits: PriceLimits

    @classmethod
    def train(
        cls, train_df: DataFrame, version: str, limits: PriceLimits = DEFAULT_LIMITS
    ) -> "PriceModel":
        """Train on rows with ``category``, ``stock``, ``season`` and a positive ``price``."""
        keyed_df = train_df.withColumn(
            "category_key", F.explode(F.array(_null_safe_category_key(), F.lit(None)))
        )
        stats = quartiles(keyed_df, "price", "category_key")
        stats = checkpoint(
            stats.select(
                "category_key",
                *(F.col(name).cast("double") for name in QUARTILE_NUMBERS),
            )
        )
        encoding = stats.filter(F.col("category_key").isNotNull())
        overall = (
            stats.filter(F.col("category_key").isNull())
            .select(*QUARTILE_NUMBERS)
            .first()
        )
        if overall is None:
            return cls(
                version, encoding, dict.fromkeys(QUARTILE_NUMBERS), 0.0, {}, limits
            )

        features = _build_features(limits)
        max_log_ratio = limits.max_log_ratio
        features_df = lookup(
            train_df.withColumn("category_key", _null_safe_category_key()),
            encoding,
            "category_key",
        ).select(
            array_to_vector(F.array(*features.values())).alias("features"),
            _clip(
                F.log(F.col("price") / F.col("median")), -max_log_ratio, max_log_ratio
            ).alias("label"),
        )
        lr_model = LinearRegression(solver="normal", regParam=0.01).fit(features_df)
        weights = dict(zip(features, lr_model.coefficients.toArray().tolist()))
        return cls(
            version, encoding, overall.asDict(), lr_model.intercept, weights, limits
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, and the category median as ``baseline_price`` for comparison."""
        features = _build_features(self.limits)
        factor = F.exp(
            sum(
                (features[name] * weight for name, weight in self.weights.items()),
                F.lit(self.intercept),
            )
        )
        q1, median, q3 = (
            F.coalesce(name, F.lit(self.overall[name])) for name in QUARTILE_NUMBERS
        )
        price = (
            _clip(median * factor, q1, q3)
            if self.limits.within_quartiles
            else median * factor
        )
        return lookup(
            df.withColumn("category_key", _null_safe_category_key()),
            self.encoding,
            "category_key",
            "left",
        ).select(
            *df.columns, price.alias("predicted_price"), median.alias("baseline_price")
        )

    def save(self, output: OutputFolder) -> None:
        params = {
            name: getattr(self, name)
            for name in ("version", "overall", "intercept", "weights")
        }
        output.publish(
            MODEL_NAME,
            self.encoding,
            **{MODEL_NAME: params | {"limits": asdict(self.limits)}},
        )

    @classmethod
    def load(cls, output: OutputFolder) -> "PriceModel":
        params = output.notes[MODEL_NAME]
        return cls(
            encoding=output.read(MODEL_NAME),
            **params | {"limits": PriceLimits(**params.get("limits", {}))},
        )


def _null_safe_category_key() -> Column:
    """Wrap ``category`` in a struct so that null categories match in joins."""
    return F.struct("category")


def _build_features(limits: PriceLimits) -> dict[str, Column]:
    stock = _clip(
        F.coalesce(F.col("stock").cast("double"), F.lit(0.0)), 0, limits.ample_stock
    )
    flags = {
        f"season_{quarter}": F.col("season").eqNullSafe(quarter)
        for quarter in (1, 2, 3, 4)
    }
    flags["stock_unknown"] = F.col("stock").isNull()
    return {
        "stock": stock,
        "log_stock": F.log1p(stock),
        **{name: flag.cast("double") for name, flag in flags.items()},
    }


def _clip(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
