"""Multi-hop jobs over the also-viewed graph. Each returns one row per asin in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.graph.catalog_graph import Graph, build_price_graph
from shelfloom.graph.components import connected_components
from shelfloom.graph.pagerank import pagerank
from shelfloom.graph.propagation import propagate_values
from shelfloom.graph.reach import two_hop_reach
from shelfloom.sources.tables import read_table


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return build_price_graph(read_table(spark, data_dir, "products"))


def two_hop_neighbor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean price of distinct products within two also-viewed hops."""
    neighbor_stats = two_hop_reach(_load_graph(spark, data_dir))
    return neighbor_stats.withColumnsRenamed({"id": "asin", "mean_value": "mean_price"})


def also_viewed_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the also-viewed graph."""
    return connected_components(_load_graph(spark, data_dir)).withColumnRenamed(
        "id", "asin"
    )


def also_viewed_pagerank(
    spark: SparkSession, data_dir: str, steps: int = 20
) -> DataFrame:
    """Compute each product's PageRank in the also-viewed graph."""
    return pagerank(_load_graph(spark, data_dir), steps).withColumnRenamed("id", "asin")


def neighbor_price_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively impute missing prices from also-viewed products until no more can be filled."""
    prices = propagate_values(_load_graph(spark, data_dir))
    return prices.withColumnsRenamed(
        {"id": "asin", "value": "price", "wave": "filled_in_round"}
    )
