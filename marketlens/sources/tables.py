"""Access to the raw tables of one extract folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.schemas import RAW_SCHEMAS, SEED_SCHEMA
from marketlens.sources.versions import read_table


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


class RawTables:
    """The raw Parquet tables of one folder, read lazily with declared schemas.

    ``path_format`` locates a table from the folder and its name; the default
    expects ``<folder>/<name>.parquet``. Tables that were loaded with
    :func:`marketlens.sources.ingest.ingest_raw_tables` are found with ``"{folder}/{name}"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_format: str = "{folder}/{name}.parquet",
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.path_format = path_format

    def path(self, name: str) -> str:
        return self.path_format.format(folder=self.folder, name=name)

    def read(self, name: str) -> DataFrame:
        """The table ``name``; a raw table or the seed is read with its declared schema.

        Declaring the schema spares Spark reading file footers to infer it.
        """
        schema = SEED_SCHEMA if name == "marketing_spend" else RAW_SCHEMAS.get(name)
        if schema is None:
            return read_table(self.spark, self.path(name))
        return conform(read_table(self.spark, self.path(name), schema), schema)

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.read("purchase_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.read("order_items")

    @cached_property
    def order_payments(self) -> DataFrame:
        return self.read("order_payments")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self.read("order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.read("sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.read("geolocation")

    @cached_property
    def product_category_name_translation(self) -> DataFrame:
        return self.read("product_category_name_translation")

    @cached_property
    def marketing_spend(self) -> DataFrame:
        return self.read("marketing_spend")
