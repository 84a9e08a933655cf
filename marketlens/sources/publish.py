"""Publishing results as named views and tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketlens.session import remove_output
from marketlens.sources.versions import new_version, switch

# Most columns are ids in hexadecimal, which Spark's default codec leaves at full length.
COMPRESSION = "zstd"


def ensure_namespace(spark: SparkSession, database: str, location: str) -> None:
    """Create the catalog namespace ``database`` at ``location`` if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def publish_views(frames: Mapping[str, DataFrame]) -> None:
    """Make each DataFrame queryable by name in SQL (session-scoped views)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def replace_table(
    df: DataFrame,
    path: str,
    table: str | None = None,
    database: str | None = None,
    bucket_by: str | None = None,
    buckets: int | None = None,
    keep: int | None = None,
) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path``, and read it back.

    The rows are written once, beside the version that is there. Only then are readers
    switched over, so whenever this stops, they find the old table or the new one, whole.
    Read the table with :func:`marketlens.sources.versions.read_table` or, with ``table``,
    as ``database.table`` from the catalog. A catalog table whose columns or buckets
    change has to be created anew, so its name is missing for a moment.

    With ``bucket_by`` (which needs ``table``), rows are hashed into ``buckets`` files
    per key, and the table is read back through the catalog so that later joins and
    aggregations on that key can skip their shuffle. With ``keep``, only that many of the versions
    that this process wrote to ``path`` stay; it is for tables that are replaced again and again.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    version = new_version()
    folder = f"{path}/{version}"
    try:
        if table is None:
            df.write.option("compression", COMPRESSION).parquet(folder)
        else:
            name = f"`{database}`.`{table}`" if database else f"`{table}`"
            draft = name[:-1] + "_" + version.replace("-", "_") + "`"
            _bucketed(df, bucket_by, buckets).option("path", folder).saveAsTable(draft)
    except Exception:
        remove_output(spark, folder)  # what this call had written of the new version
        raise
    switch(spark, path, [version])
    if table is not None:
        _rename_table(spark, draft, name, folder)
    if keep is not None:
        own = _written.setdefault(path, [])
        own.append(folder)
        while len(own) > keep:
            remove_output(spark, own.pop(0))
    return spark.table(name) if bucket_by else spark.read.schema(df.schema).parquet(folder)


_written: dict[str, list[str]] = {}  # folders of the versions that this process wrote, by table


def _bucketed(df: DataFrame, key: str | None, buckets: int | None) -> DataFrameWriter:
    if key is None:
        return df.write.format("parquet").option("compression", COMPRESSION)
    count = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hash-partitioning on the bucket key uses the same hash as bucketing,
    # so each writer task holds one bucket and writes one file.
    return df.repartition(count, key).write.format("parquet").option("compression", COMPRESSION).bucketBy(count, key).sortBy(key)


def _layout(spark: SparkSession, name: str) -> list[tuple]:
    """Columns and buckets of a catalog table."""
    columns = [(c.name, c.dataType) for c in spark.catalog.listColumns(name)]
    told = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name in ('Num Buckets', 'Bucket Columns', 'Sort Columns')")
    return columns + sorted((r.col_name, r.data_type) for r in told.collect())


def _rename_table(spark: SparkSession, draft: str, name: str, folder: str) -> None:
    """Make ``name`` show what the catalog table ``draft`` shows; the files stay where they are."""
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name) and _layout(spark, name) == _layout(spark, draft):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} LIKE {draft} LOCATION '{place}'")
    spark.sql(f"DROP TABLE {draft}")
    spark.catalog.refreshTable(name)
