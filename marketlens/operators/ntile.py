"""Exact ``ntile`` over a whole table without a single-partition sort.

``ntile(n) over (order by ...)`` with no partition makes Spark move every row
into one task. Here the rows are range-partitioned on the full sort key
(which must be a strict order, so ties are broken by unique columns), sorted
within each partition and written to the checkpoint folder. Each row's global
position is then its partition's offset plus its index inside the partition;
only one count per partition reaches the Spark driver.

With ``N`` rows and ``n`` tiles, ``b = N div n`` and ``r = N mod n``: the first
``r`` tiles hold ``b + 1`` rows and the rest ``b``, in sort order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import output_folder, reliable_checkpoint, remove_output

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def tile_of_position(position: Column, total: int, tiles: int) -> Column:
    """Tile (1-based) of a 1-based position among ``total`` rows."""
    b, r = divmod(total, tiles)
    c = r * (b + 1)
    first = F.floor((position - 1) / F.lit(b + 1)) + 1
    if b == 0:
        return first.cast("long")
    rest = F.lit(r) + F.floor((position - 1 - F.lit(c)) / F.lit(b)) + 1
    return F.when(position <= F.lit(c), first).otherwise(rest).cast("long")


def global_ntile(
    df: DataFrame,
    order_by: Sequence[Column],
    tiles: int,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with a column ``name`` equal to ``ntile(tiles)`` over ``order_by``.

    ``order_by`` holds sort expressions (``asc_nulls_first()`` and the like)
    and must order the rows strictly; the result then equals a single sorted
    pass at any data size and any partition count.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    ranged = reliable_checkpoint(ranged)

    row_id = F.monotonically_increasing_id()
    indexed = ranged.withColumn("_ntile_row_id", row_id)
    partition = F.shiftright(F.col("_ntile_row_id"), _INDEX_BITS)
    index = F.col("_ntile_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))

    counts = dict(
        indexed.groupBy(partition.alias("p")).count().select("p", "count").collect()
    )
    if not counts:
        return ranged.withColumn(name, F.lit(None).cast("long"))
    last = max(counts)
    sizes = [counts.get(p, 0) for p in range(last + 1)]
    offsets = [0, *accumulate(sizes)][:-1]
    total = sum(sizes)

    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (partition + 1).cast("int"))
    position = offset + index + 1
    return indexed.withColumn(name, tile_of_position(position, total, tiles)).drop(
        "_ntile_row_id"
    )


def ntiles_by_cuts(
    df: DataFrame, rankings: Mapping[str, Column], ties: Sequence[Column], tiles: int, num_partitions: int | None = None
) -> list[Column]:
    """``ntile(tiles)`` of each ranking, ascending with NULLs first, as expressions on ``df`` with the rankings' names.

    A ranking is a number (up to nine decimals); equal ones are ordered by ``ties``, and both together
    must order the rows strictly. Only these keys are sorted, all rankings in one pass:
    the number of the ranking comes first in the sort key. The first key of each tile is then looked up, and a
    row's tile follows from comparing its keys with those, so wide rows neither move
    nor get written. ``df`` is read again when the expressions are used, so it should
    be stored.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def key(number: int, by: Column) -> Column:
        return F.struct(F.lit(number).alias("ranking"), by.cast("decimal(38,9)").alias("by"), *[t.alias(f"tie{i}") for i, t in enumerate(ties)])

    keys = [key(number, by) for number, by in enumerate(rankings.values())]
    every = df.select(F.explode(F.array(*keys)).alias("key"))
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    ranged = every.repartitionByRange(parts, "key").sortWithinPartitions("key")
    folder = output_folder(spark, "sorted-keys")
    indexed = ranged.select("key", F.spark_partition_id().alias("part"), index.alias("at"))
    indexed.write.option("compression", "zstd").parquet(folder)
    placed = spark.read.schema(indexed.schema).parquet(folder)

    # One count per partition and ranking; positions run on through all rankings.
    sizes = sorted((r.ranking, r.part, r.n) for r in placed.groupBy("key.ranking", "part").agg(F.count(F.lit(1)).alias("n")).collect())
    filled, first = Counter(), F.lit(False)
    for ranking in range(len(keys)):
        own = [(part, n) for number, part, n in sizes if number == ranking]
        b, r = divmod(sum(n for _, n in own), tiles)
        for start in (t * b + min(t, r) for t in range(1, tiles)):
            before = 0
            for part, n in own:
                if before <= start < before + n:
                    first |= (F.col("part") == part) & (F.col("at") == filled[part] + start - before)
                before += n
        filled.update(dict(own))
    cuts = placed.where(first).select("key").collect()
    remove_output(spark, folder)

    kind = every.schema["key"].dataType
    out = []
    for number, name in enumerate(rankings):
        tile = F.lit(1).cast("long")
        for cut in (r.key for r in cuts if r.key.ranking == number):
            bound = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(cut, kind)])
            tile += (keys[number] >= bound).cast("long")
        out.append(tile.alias(name))
    return out
