"""Small raw table sets written as Parquet for hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from marketlens.sources.schemas import RAW_SCHEMAS, SEED_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def hexid(n: int, prefix: str = "") -> str:
    """A 32-character lower-case hex id, made up for the tests."""
    return (prefix + format(n, "x")).rjust(32, "0")[:32]


_ARROW = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(),
          "timestamp": pa.timestamp("us", tz="UTC")}


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write the given rows as raw Parquet tables; every other raw table is written empty."""
    schemas = dict(RAW_SCHEMAS, marketing_spend=SEED_SCHEMA)
    for name, schema in schemas.items():
        arrow_schema = pa.schema(
            [pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields]
        )
        rows = tables.get(name, [])
        columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.table(
            [pa.array(list(col), type=field.type) for col, field in zip(columns, arrow_schema)],
            schema=arrow_schema,
        )
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def order(oid, cid, status="delivered", purchase="2022-05-10 15:00", approved=None,
          carrier=None, delivered=None, estimate=None):
    times = [ts(x) if x else None for x in (purchase, approved, carrier, delivered, estimate)]
    return (oid, cid, status, *times)


def customer(cid, person, zip_code=1037, city="sao paulo", state="SP"):
    return (cid, person, zip_code, city, state)


def item(oid, n, pid, sid, price, freight, limit="2022-05-12 10:00"):
    return (oid, n, pid, sid, ts(limit), price, freight)


def payment(oid, seq, ptype, installments, value):
    return (oid, seq, ptype, installments, value)


def review(rid, oid, score, created="2022-05-20 00:00", answered="2022-05-21 10:00"):
    return (rid, oid, score, None, None, ts(created), ts(answered))


def product(pid, category="cama_mesa_banho", weight=500, length=10, height=10, width=10):
    return (pid, category, 40, 300, 2, weight, length, height, width)


def seller(sid, zip_code=2000, city="campinas", state="SP"):
    return (sid, zip_code, city, state)


TRANSLATION = [("cama_mesa_banho", "bed_bath_table"), ("esporte_lazer", "sports_leisure")]
