"""Features for a model that predicts a product's mean rating from catalog data alone."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, concat, lit, struct

from shelfloom.functions.catalog import (
    first_sales_rank,
    related_count,
    round_to_float32,
    title_or_unknown,
    top_category,
)
from shelfloom.functions.numeric import DEFAULT_SEED, finite_or_null
from shelfloom.functions.vectors import zeros
from shelfloom.ml.encoding import N_COMPONENTS, CategoryEncoder
from shelfloom.ml.title_vectors import with_title_vectors
from shelfloom.ml.word_vectors import train_word_vectors
from shelfloom.operators.links import neighbor_prices
from shelfloom.session import run_concurrently
from shelfloom.sources.outputs import OutputFolder

NUMERIC_INPUTS = ("price", "bestSalesRank", "countAlsoViewed", "meanPriceAlsoViewed")


def model_inputs(products: DataFrame) -> DataFrame:
    """Return one row per catalog asin with its raw `NUMERIC_INPUTS`, category and title.

    Deduplication prefers a row with a price and does not depend on row order.
    """
    price = finite_or_null(col("price"))
    record = struct(
        price.alias("price"),
        first_sales_rank().alias("bestSalesRank"),
        coalesce(related_count(), lit(0)).alias("countAlsoViewed"),
        top_category().alias("category"),
        title_or_unknown(col("title")).alias("title"),
    )
    deduplicated = (
        products.dropna(subset="asin")
        .groupBy("asin")
        .agg(F.max(record).alias("record"))
    )
    # The low-order bits of a mean depend on summation order and must not affect tree splits.
    mean_price = round_to_float32(col("meanPriceAlsoViewed"))
    neighbors = neighbor_prices(products).withColumn("meanPriceAlsoViewed", mean_price)
    return deduplicated.select("asin", "record.*").join(neighbors, "asin", "left")


@dataclass(frozen=True)
class CatalogFeaturizer:
    """Fitted imputation values and encoders that convert `model_inputs` to feature arrays."""

    fills: Mapping[str, float]
    encoder: CategoryEncoder
    word_vectors: DataFrame

    @classmethod
    def fit(cls, inputs: DataFrame, model_dir: str, seed: int = DEFAULT_SEED) -> Self:
        """Fit the three independent stages concurrently and save each under `model_dir`."""
        folder = OutputFolder(inputs.sparkSession, model_dir)

        def fit_imputer() -> Mapping[str, float]:
            means = inputs.agg(*(avg(name).alias(name) for name in NUMERIC_INPUTS))
            fill_values = means.fillna(0.0).first().asDict()
            folder.save_result("fills", fill_values)
            return fill_values

        def fit_encoder() -> CategoryEncoder:
            return CategoryEncoder.fit(inputs, N_COMPONENTS).save(
                folder.table_path("categories")
            )

        def fit_embeddings() -> DataFrame:
            return folder.save_table(
                "word_vectors", train_word_vectors(inputs, seed=seed)
            ).rows

        return cls(
            *run_concurrently(
                inputs.sparkSession, fit_imputer, fit_encoder, fit_embeddings
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a featurizer saved by `fit`."""
        folder = OutputFolder(spark, model_dir)
        return cls(
            folder.load_result("fills"),
            CategoryEncoder.load(spark, folder.table_path("categories")),
            spark.read.parquet(folder.table_path("word_vectors")),
        )

    def transform(self, inputs: DataFrame) -> DataFrame:
        """Return (asin, features), combining imputed numerics, category PCA and title vector."""
        imputed = [
            coalesce(name, lit(float(self.fills[name]))) for name in NUMERIC_INPUTS
        ]
        category_pca = coalesce("categoryPCA", zeros(self.encoder.n_components))
        encoded = with_title_vectors(self.encoder.transform(inputs), self.word_vectors)
        features = concat(array(*imputed), category_pca, "titleVector")
        return encoded.select("asin", features.alias("features"))
