"""CSV extracts: reading with inferred or declared schemas, and writing.

Times in the extracts are UTC text ``yyyy-MM-dd HH:mm:ss``. Quotes inside a
field are doubled, and a missing value is ``\\N`` or an unquoted empty field, so a
quoted empty text stays an empty text. Only the reviews file has quoted line breaks, and a file
read in multi-line mode cannot be split, so that mode is used for it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.schemas import ORDER_REVIEWS_SCHEMA, SEED_SCHEMA

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NULL_TEXT = "\\N"


def _reader(spark: SparkSession, time_zone: str) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("timeZone", time_zone)
    )


def read_csv_inferred(spark: SparkSession, path: str, time_zone: str = "UTC") -> DataFrame:
    """Read a CSV extract with a header row, inferring column types.

    Inference costs an extra pass over the file and turns ZIP prefixes into
    integers (a leading zero is lost), so declared schemas are preferred.
    """
    return _reader(spark, time_zone).option("inferSchema", True).csv(path)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_zone: str = "UTC",
    multi_line: bool = False,
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """Read a CSV extract against a declared schema.

    The header must name the schema's columns and every field must parse;
    otherwise reading fails as a whole (no partial result). To be sure of that for a
    query of any columns, the file is parsed once up front; a load that writes
    all columns parses them anyway and takes :func:`csv_extract`. ``null_text`` and
    unquoted empty fields read as NULL. For an extract that writes NULL as
    ``""``, pass an empty ``null_text``; empty texts then read as NULL too.
    """
    frame = csv_extract(spark, path, schema, time_zone, multi_line, null_text)
    frame.write.format("noop").mode("overwrite").save()
    return frame


def csv_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_zone: str = "UTC",
    multi_line: bool = False,
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """A CSV extract as :func:`read_csv_typed` reads it, not parsed yet.

    A malformed field fails the job that reads its column, so write all columns to check all.
    """
    reader = (
        _reader(spark, time_zone)
        .schema(schema)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nullValue", null_text)
        .option("emptyValue", "")
    )
    if multi_line:
        reader = reader.option("multiLine", True)
    return reader.csv(path)


def read_reviews_multiline(
    spark: SparkSession,
    path: str,
    schema: StructType = ORDER_REVIEWS_SCHEMA,
    time_zone: str = "UTC",
) -> DataFrame:
    """Read the reviews extract, whose quoted messages hold line breaks.

    Messages and titles come back byte for byte, CR LF, quotes, commas,
    emoji and edge spaces included, and an empty text stays apart from a missing one.
    """
    return read_csv_typed(spark, path, schema, time_zone, multi_line=True)


def read_marketing_spend(spark: SparkSession, path: str) -> DataFrame:
    """Read the marketing-spend seed CSV (``month, channel, spend_brl``).

    ``month`` is declared as text: inferred, ``2021-01`` would become a
    timestamp.
    """
    return read_csv_typed(spark, path, SEED_SCHEMA)


def write_csv(df: DataFrame, path: str, time_zone: str = "UTC", compression: str = "none") -> None:
    """Write ``df`` as a CSV extract: header, every field quoted, quotes doubled.

    Edge spaces are kept. Spark writes one file per partition into ``path``; its readers
    unpack compressed files by themselves.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("compression", compression)
        .option("quoteAll", True)
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("timeZone", time_zone)
        .csv(path)
    )
