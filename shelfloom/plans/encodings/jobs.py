"""Jobs for category encoding and principal component analysis (PCA)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from shelfloom.functions.catalog import top_category
from shelfloom.ml.encoding import N_COMPONENTS, CategoryEncoder
from shelfloom.ml.examples import N_FEATURES
from shelfloom.ml.pca import principal_components
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.tables import read_table, read_tables


def category_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dictionary that maps categories to zero-based indices by descending frequency."""
    encoder = CategoryEncoder.fit(read_table(spark, data_dir, "products_processed"))
    saved_encoder = encoder.save(
        OutputFolder(spark, out_dir).table_path("category_index")
    )
    return saved_encoder.dictionary.drop("categoryPCA")


def category_one_hot_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the catalog's top-level categories with an encoder fitted on `products_processed`.

    Rows with a null or unseen category are kept but not encoded. Reports the count of each.
    """
    output = OutputFolder(spark, out_dir)
    train_df, products = read_tables(spark, data_dir, "products_processed", "products")
    categories_df = products.select("asin", top_category().alias("category"))
    saved_table = output.save_table(
        "encoded_categories",
        CategoryEncoder.fit(train_df).transform(categories_df).drop("categoryPCA"),
        n_null=count_if(isnull("category")),
        n_unseen=count("category") - count("categoryIndex"),
    )
    output.save_result(
        "encoded_categories", {"n_rows": saved_table.n_rows, **saved_table.metrics}
    )
    return saved_table.rows


def category_pca_features(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Encode each processed product's category as an index, a one-hot vector and a PCA projection."""
    categories_df = read_table(spark, data_dir, "products_processed").select(
        "asin", "category"
    )
    return CategoryEncoder.fit(categories_df, n_components).transform(categories_df)


def feature_pca(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Compute the principal components of the model features and their explained variance."""
    train_df = read_table(spark, data_dir, "rating_train")
    return principal_components(train_df, col("features"), N_FEATURES, n_components)
