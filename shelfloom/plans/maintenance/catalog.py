"""Catalog upserts that handle late, duplicate and replayed updates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, map_entries

from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators import changes
from shelfloom.plans.maintenance.update_log import UpdateLog
from shelfloom.session import run_concurrently
from shelfloom.sources.batch_tables import AppendTable, KeyedTable
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.schemas import PRODUCT_UPDATES_SCHEMA, PRODUCTS_SCHEMA
from shelfloom.sources.tables import conform_to_schema, read_tables


class StoredCatalog:
    """A versioned catalog that tracks the last update applied to each product.

    Deleted products are kept as tombstones, so an older, late-arriving upsert cannot restore them.
    Version 0 is the initial catalog, and each merged batch creates a new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = KeyedTable(
            spark, f"{path}/catalog", PRODUCT_UPDATES_SCHEMA, "asin"
        )
        self.log = UpdateLog(spark, f"{path}/catalog_updates")
        self.quarantine = AppendTable(
            spark, f"{path}/invalid_updates", PRODUCT_UPDATES_SCHEMA
        )

    def catch_up(
        self, products: DataFrame, updates: DataFrame, months_per_batch: int
    ) -> None:
        """Initialize the catalog if it does not exist, then merge all pending updates."""
        run_concurrently(
            self._spark,
            lambda: self.table.initialize(
                conform_to_schema(products, PRODUCT_UPDATES_SCHEMA)
            ),
            lambda: self.log.record(updates, months_per_batch),
        )
        run_concurrently(self._spark, self._merge_logged, self._quarantine_logged)

    def _quarantine_logged(self) -> None:
        if pending := self.log.batches(
            after=max(self.quarantine.batches(), default=None)
        ):
            invalid = self.log.read_batches(pending).where(~changes.is_valid_update())
            self.quarantine.append(pending[-1], invalid)

    def _merge_logged(self) -> None:
        """Merge each pending batch, applying only valid updates that supersede all earlier ones."""
        for batch_id in self.log.batches(after=self.table.version()):
            prior_updates = self.log.read_batches(range(batch_id)).where(
                changes.is_valid_update()
            )
            max_precedence = prior_updates.groupBy("asin").agg(
                F.max(changes.update_precedence()).alias("stored")
            )
            newer_updates = (
                changes.get_latest_updates(self.log.read_batches([batch_id]))
                .join(max_precedence, "asin", "left")
                .where(isnull("stored") | (changes.update_precedence() > col("stored")))
            )
            self.table.merge(batch_id, newer_updates.drop("stored"))

    def versions(self) -> range:
        """Return the committed catalog versions."""
        return range(self.table.version() + 2 if self.table.is_initialized() else 0)

    def products(self, version: int | None = None) -> DataFrame:
        """Return active products at `version` (default: latest), with their last update id, if any."""
        if version is not None and version not in self.versions():
            raise ValueError(f"The stored catalog has no complete version {version}")
        snapshot = self.table.read(None if version is None else version - 1)
        active_products = snapshot.where(~col("change_type").eqNullSafe(changes.DELETE))
        return active_products.select(*PRODUCTS_SCHEMA.names, "update_id")


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_per_batch: int = 6,
) -> DataFrame:
    """Merge product upserts and deletes into the stored catalog in arrival order.

    The latest change per product takes precedence, regardless of arrival time. Rerunning with the
    same output directory merges only new update ids. The returned DataFrame represents maps as
    entry arrays in stored order.
    """
    catalog = StoredCatalog(spark, OutputFolder(spark, out_dir).path)
    catalog.catch_up(
        *read_tables(spark, data_dir, "products", "product_updates"), months_per_batch
    )
    return _format_for_output(catalog.products())


def read_catalog_version(
    spark: SparkSession, catalog_dir: str, version: int
) -> DataFrame:
    """Read the catalog snapshot after the first `version` update batches.

    Reads only `catalog_dir` and writes nothing. Raises ValueError if the version is not committed.
    """
    return _format_for_output(StoredCatalog(spark, catalog_dir).products(version))


def catalog_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge updates in batches by arrival quarter and return every catalog version.

    `quarter_start` identifies the quarter that produced each version, and is null for version 0.
    """
    path = OutputFolder(spark, out_dir).path
    catalog = StoredCatalog(spark, path)
    months_per_batch = changes.MONTHS_PER_QUARTER
    catalog.catch_up(
        *read_tables(spark, data_dir, "products", "product_updates"), months_per_batch
    )
    updates = catalog.log.read_batches(catalog.log.batches())
    quarter_starts = dict(
        updates.groupBy("batch")
        .agg(F.max(changes.period_start(months_per_batch)))
        .collect()
    )

    def read_labeled_snapshot(version: int) -> DataFrame:
        return read_catalog_version(spark, path, version).select(
            lit(version).alias("version"),
            lit(quarter_starts.get(version - 1)).cast("date").alias("quarter_start"),
            "*",
        )

    snapshots = run_concurrently(
        spark,
        *(partial(read_labeled_snapshot, version) for version in catalog.versions()),
    )
    return reduce(DataFrame.union, snapshots)


def _format_for_output(products: DataFrame) -> DataFrame:
    entries = {name: map_entries(name) for name in ("salesrank", "related")}
    return products.withColumns({"price": finite_or_null(col("price")), **entries})
