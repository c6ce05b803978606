"""Reading the four source tables of the shop.

The tables arrive either as Parquet files under one folder
(``{root}/{name}.parquet``) or as catalog tables. Reads are lazy; Catalyst
prunes the columns each job uses and pushes its filters into the scan.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STORE_SALES = "store_sales"
PRODUCT_ITEMS = "product_items"
WEB_CLICKSTREAMS = "web_clickstreams"
PRODUCT_REVIEWS = "product_reviews"

SOURCE_TABLES = (STORE_SALES, PRODUCT_ITEMS, WEB_CLICKSTREAMS, PRODUCT_REVIEWS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def source_name(root: str) -> str:
    """A short name for a folder, fit for paths of what is derived from it."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def table_scan(spark: SparkSession, name: str, root: str | None = None,
               refresh: bool = False) -> DataFrame:
    """Read one table, from ``root`` if given, else from the catalog.

    With ``refresh`` cached file listings and metadata are dropped first, so
    files replaced since the last read are seen.
    """
    if root is None:
        if refresh:
            spark.catalog.refreshTable(name)
        return spark.table(name)
    path = table_path(root, name)
    if refresh:
        spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


@dataclass
class RetailTables:
    """The source tables of one shop, read from a folder or the catalog."""

    spark: SparkSession
    root: str | None = None
    refresh: bool = False

    def read(self, name: str) -> DataFrame:
        return table_scan(self.spark, name, self.root, self.refresh)

    @property
    def store_sales(self) -> DataFrame:
        return self.read(STORE_SALES)

    @property
    def product_items(self) -> DataFrame:
        return self.read(PRODUCT_ITEMS)

    @property
    def web_clickstreams(self) -> DataFrame:
        return self.read(WEB_CLICKSTREAMS)

    @property
    def product_reviews(self) -> DataFrame:
        return self.read(PRODUCT_REVIEWS)
