"""Hedonic model of market value: a regression on property features, multiplied by a location premium."""

import datetime
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.models.features import fit_linear, clipped_exp, with_features
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key
from lotline.sinks.versioned import VersionedTable
from lotline.workspace import exists, materialize

_NUMERIC_FEATURES = (
    "ln(least(greatest(living_area_sqft, 200), 20000))",
    "if(lot_sqft BETWEEN 200 AND 50000000, ln(lot_sqft), NULL)",
    "if(bedrooms BETWEEN 0 AND 20, bedrooms, NULL)",
    "if(bathrooms BETWEEN 0 AND 20, bathrooms, NULL)",
    "if(year_built BETWEEN 1850 AND 2100, (year_built - 1980) / 50, NULL)",
    "if(garage_sqft BETWEEN 0 AND 5000, garage_sqft / 400, NULL)",
    "try_cast(nullif(regexp_extract(quality_class, '[0-9]{1,3}', 0), '') AS int) / 50",
    "greatest(_years_from_valuation, -5)",
)
_CATEGORICAL_FEATURES = (
    "condition",
    "left(land_use_code, 3)",
    "left(quality_class, 1)",
    "pool_year > 0",
)

# Model input columns. Assessed values and transfer taxes are excluded to avoid target leakage.
INPUT_COLUMNS = """
    living_area_sqft lot_sqft bedrooms bathrooms year_built garage_sqft quality_class condition land_use_code
    pool_year situs_city neighborhood
""".split()

# Sales with an absolute log-price residual above this threshold are treated as non-market sales.
OUTLIER_DISTANCE = 0.6

# Strength of the prior that shrinks each area's premium toward zero, as an equivalent number of sales.
PRIOR_SALES = 0.3

_AREA_COLUMNS = ("situs_city", "neighborhood")
_PREMIUM_SCHEMA = "level string, area string, premium double"


@dataclass(frozen=True)
class PriceModel:
    """A log-price regression plus ``premiums``, a log-scale adjustment for each city and neighborhood.

    The number of areas grows with the data, so premiums are stored as a lookup table instead of model parameters.
    """

    regression: LinearRegressionModel
    premiums: DataFrame

    @classmethod
    def fit(cls, sold_homes: DataFrame, valuation_date: datetime.date) -> "PriceModel":
        """Fit market values as of ``valuation_date`` from ``last_sale_price`` and ``last_sale_date``.

        An initial fit estimates premiums and identifies outliers; the refit subtracts premiums and downweights outliers.
        """
        dated_sales = sold_homes.withColumn(
            "_years_from_valuation",
            F.datediff("last_sale_date", F.lit(valuation_date)) / 365.25,
        )
        sales = materialize(
            with_features(dated_sales, _CATEGORICAL_FEATURES, _NUMERIC_FEATURES)
        )
        log_price = F.log("last_sale_price")
        initial_model = cls._around(
            fit_linear(sales, log_price), sales.withColumn("weight", F.lit(1.0))
        )
        abs_residual = F.abs(log_price - F.col("prediction") - F.col("premium"))
        weighted = initial_model._scored(sales).withColumn(
            "weight", F.when(abs_residual < OUTLIER_DISTANCE, 1.0).otherwise(0.01)
        )
        weighted = materialize(weighted.drop("prediction"))
        return cls._around(
            fit_linear(weighted, log_price - F.col("premium"), "weight"), weighted
        )

    def predict(self, homes: DataFrame) -> DataFrame:
        """Add ``predicted_price`` in whole dollars."""
        scored = self._scored(
            with_features(
                homes.withColumn("_years_from_valuation", F.lit(0)),
                _CATEGORICAL_FEATURES,
                _NUMERIC_FEATURES,
            )
        )
        price = F.round(clipped_exp(F.col("prediction") + F.col("premium")))
        return scored.select(*homes.columns, price.alias("predicted_price"))

    def save(self, root: str) -> int:
        """Save the model as the next version under ``root`` and return the version. Earlier versions are retained."""
        premiums = VersionedTable(self.premiums.sparkSession, f"{root}/premiums")
        version = max(premiums.versions(), default=0) + 1
        while exists(premiums.spark, f"{root}/regression_{version}"):
            version += 1
        # Commit the premiums last, because that commit makes the version visible to readers.
        self.regression.save(f"{root}/regression_{version}")
        premiums.commit(version, self.premiums)
        return version

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> "PriceModel":
        """Load a saved model, defaulting to the latest version."""
        premiums = VersionedTable(spark, f"{root}/premiums")
        versions = [
            stored for stored in premiums.versions() if version in (None, stored)
        ]
        if not versions:
            raise FileNotFoundError(f"no such price model under {root}")
        regression = LinearRegressionModel.load(f"{root}/regression_{versions[-1]}")
        return cls(regression, premiums.read(_PREMIUM_SCHEMA, versions[-1:]))

    @classmethod
    def _around(
        cls, regression: LinearRegressionModel, sales: DataFrame
    ) -> "PriceModel":
        """Build a model whose area premiums are weighted mean residuals, shrunk toward zero for small samples."""
        areas = F.create_map(
            *[part for level in _AREA_COLUMNS for part in (F.lit(level), level)]
        )
        residual = F.log("last_sale_price") - F.col("prediction")
        premium = F.sum(residual * F.col("weight")) / (F.sum("weight") + PRIOR_SALES)
        area_sales = regression.transform(sales).select(
            "*", F.explode(areas).alias("level", "area")
        )
        return cls(
            regression,
            materialize(
                area_sales.groupBy("level", "area").agg(premium.alias("premium"))
            ),
        )

    def _scored(self, homes: DataFrame) -> DataFrame:
        """Add the regression ``prediction`` and the ``premium`` of the most specific area that has one."""

        def join_premium(df: DataFrame, level: str) -> DataFrame:
            lookup = self.premiums.filter(F.col("level") == level).selectExpr(
                f"area AS {level}", f"premium AS _{level}"
            )
            return lookup_join(df, lookup, [level])

        joined = reduce(join_premium, _AREA_COLUMNS, self.regression.transform(homes))
        return joined.withColumn(
            "premium",
            F.coalesce(*[f"_{level}" for level in reversed(_AREA_COLUMNS)], F.lit(0.0)),
        )


def backtest(
    homes: DataFrame, ledger: DataFrame, cutoff: datetime.date, model_path: str
) -> DataFrame:
    """Fit and save a model on the homes sold before ``cutoff``, then predict a price for every home.

    Each prediction is paired with ``later_price``, the price of the home's first individual sale on or after the cutoff.
    """
    sale_exprs = (
        "last_sale_price",
        "last_sale_date",
        "is_group_sale IS FALSE AS in_training",
    )
    homes = materialize(homes.selectExpr("apn_normalized", *INPUT_COLUMNS, *sale_exprs))
    model = PriceModel.fit(homes.filter("in_training"), cutoff)
    model.save(model_path)
    holdout_sales = ledger.filter(
        ~F.col("is_group_sale") & (F.col("sale_date") >= cutoff)
    )
    first_sales = first_per_key(
        holdout_sales, "parcel_key", order=["sale_date", "row_no"]
    )
    return (
        model.predict(homes)
        .join(
            first_sales.selectExpr(
                "parcel_key AS apn_normalized", "price AS later_price"
            ),
            "apn_normalized",
            "left",
        )
        .select("apn_normalized", "in_training", "later_price", "predicted_price")
    )
