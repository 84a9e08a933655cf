"""Stored tables that are replaced without a moment in which they are missing or half-written.

A table's folder holds one folder per version and a small list for each switch,
which names the folders that make up the table from then on. A new version is
written beside the old one, and adding its list is the last step. A job that stops
before that leaves the old table as it was, and a reader that began with the old
version can finish with it. Old versions stay until whoever owns the table removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LISTS = "_switches"


def _open(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _lists(spark: SparkSession, path: str) -> list[str]:
    files, folder = _open(spark, f"{path}/{_LISTS}")
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(name for name in names if name[0] not in "._")


def new_version() -> str:
    """A folder name that no other version has."""
    return f"version-{uuid.uuid4().hex[:16]}"


def switch(spark: SparkSession, path: str, folders: Iterable[str]) -> None:
    """From now on the table at ``path`` consists of ``folders``, given relative to it."""
    before = _lists(spark, path)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    files, draft = _open(spark, f"{path}/{_LISTS}/.{name}")
    out = files.create(draft)
    out.write(bytearray("\n".join(folders), "utf-8"))
    out.close()
    # Readers never see an unfinished list: it gets its name when it is complete.
    if not files.rename(draft, _open(spark, f"{path}/{_LISTS}/{name}")[1]):
        raise OSError(f"could not switch the table at {path} to its new version")


def current_folders(spark: SparkSession, path: str) -> list[str] | None:
    """The folders that make up the table now, relative to ``path``; none for a table without versions."""
    found = _lists(spark, path)
    if not found:
        return None
    files, place = _open(spark, f"{path}/{_LISTS}/{found[-1]}")
    stream = files.open(place)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text.split("\n") if text else []


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current version of the table at ``path``.

    Also reads a plain Parquet folder. With a ``schema``, a table whose folders are all gone reads as empty.
    """
    path = path.rstrip("/")
    folders = current_folders(spark, path)
    if folders == [] and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([path] if folders is None else [f"{path}/{name}" for name in folders]))
