"""Near duplicates by exact Jaccard similarity of their word shingles.

Two similar sets differ in few shingles. If a hash deals the shingles into more
parts than that, at least one part is the same in both. The join uses that to find what to compare.

1. Copies share one set and travel once. Each set posts a key for each of its parts; a
   sketch of all keys tells which may occur in several texts, and only those travel.
   Sets that meet at a key form a star around the smallest of them.
2. Unrelated texts meet too if a part holds just a common phrase, and the more texts
   there are, the more often. So each set has a signature of a few bits a shingle, and two
   signatures differ in no more bits than their sets in shingles. Inside each star only
   sets whose signatures are near enough stay together. The connected groups
   of such sets are blocks, and no link can leave a block.
3. Inside a block a T-occurrence search decides. Each set looks up its shingles
   in the block's inverted lists. The longest lists are set aside (DivideSkip);
   the short ones are merged, and a set that occurs often enough there is looked
   up in the long ones by binary search. The exact similarity follows.

Sets that links already connect aren't compared again, so a family of near copies
costs about one comparison per member. Large blocks are cut into tiles by size,
and pairs of tiles are searched by different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.bitfield import BitField
from marketlens.llm.components import components
from marketlens.llm.repeats import sketch
from marketlens.llm.storage import stored
from marketlens.llm.words import BLANKS, find_words, mix, shingle_hashes, small_batches, whole_shingles

_TILE = 4000  # sets that one search holds on each side
_BATCH = 4 << 20  # bytes of text worked on at a time
_CROWD = 64  # sets of one batch that share a key before only some of them post it
_LONGEST = 1 << 15  # bits of a signature
_DEALT = 75  # from this percentage on, sets are dealt into parts
_FEW = 40
_DEALINGS = (0, 20)  # the bits of a shingle's hash that deal it, one dealing after the other


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes, and where each text's begin.

    A text of fewer words is one shingle.
    """
    words = find_words(texts, BLANKS, lower=True)
    hashes, valid = shingle_hashes(words, size), whole_shingles(words, size)
    for n in range(1, size):
        if (first := words.bounds[:-1][words.counts == n]).size:
            hashes[first], valid[first] = shingle_hashes(words, n)[first], True
    found = hashes[valid]
    bounds = np.searchsorted(np.flatnonzero(valid), words.bounds)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(found)]] = True
    return found[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]


def set_ids(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, the same for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(found: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set a field of bits, each telling whether an odd number of shingles fell on it.

    A shingle that only one of two sets has changes one bit. So the bits in which two
    fields differ are at most the shingles in which their sets do. The length is a power of two;
    a longer field is folded to compare it with a shorter one.
    """
    sizes = np.diff(bounds)
    bits = np.minimum(1 << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64), _LONGEST)
    begin = np.concatenate(([0], np.cumsum(bits)))
    at = np.repeat(begin[:-1], sizes) + (found & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=begin[-1]) & 1).astype(np.uint8)
    buffers = [None, pa.py_buffer((begin >> 3).astype(np.int32)), pa.py_buffer(np.packbits(odd, bitorder="little"))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _described(texts: DataFrame, size: int) -> DataFrame:
    """A row per document with its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            found, bounds = shingle_sets(batch.column(1), size)
            columns = [batch.column(0), pa.array(np.diff(bounds)), pa.array(set_ids(found, bounds)), signatures(found, bounds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "signature"])

    return texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, signature binary")


def needed(n: int, percent: int) -> int:
    """How many shingles a set of ``n`` must share with any set that is similar enough."""
    return -(-percent * n // 100)


def _size_bands(largest: int, percent: int) -> np.ndarray:
    """Where bands of sizes begin; within a band any two sizes are compatible, and other compatible ones are neighbours."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(100 * edges[-1] // percent + 1)
    return np.array(edges)


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts[i]`` numbers from ``starts[i]`` on, for each ``i``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def part_keys(found: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, and the set each belongs to; any two similar sets that aren't equal share a key.

    A set is dealt into parts once for its own band of sizes and once for the band below,
    each time into one part more than the shingles in which similar sets can differ there. Two
    similar sets therefore have an equal part. If that part is empty it has nothing to
    show, so for each empty part the set is dealt anew by another hash. Where the last dealing leaves
    a part empty too, the set posts its first shingles: with ``n`` shingles of which ``T`` must
    be shared, the first ``n - T + 1`` in any fixed order hold a shared one.
    Of more than ``_FEW`` parts, that the differences hit every one but an empty one is less likely than
    that two hashes agree by chance (below 1e-16), so nothing more is posted for these.
    Below ``_DEALT`` percent parts would hold too few shingles; then these first ones are all keys.
    """
    sizes = np.diff(bounds)
    first = np.where(sizes > 0, sizes + percent * -sizes // 100 + 1, 0)
    if percent < _DEALT:
        return found[_runs(bounds[:-1], first)], np.repeat(np.arange(len(sizes)), first)
    edges = _size_bands(int(sizes.max(initial=0)), percent)
    band = np.searchsorted(edges, sizes, "right")
    smaller = np.append(edges, 100 * edges[-1] // percent + 1) - 1  # by band: the most shingles of the smaller of two sets
    most = (smaller + 100 * smaller // percent) * (100 - percent) // (100 + percent) + 1
    sets, scheme = np.tile(np.arange(len(sizes)), 2), np.concatenate((band, band - 1))
    sets, scheme = sets[some := (scheme > 0) & (sizes[sets] > 0)], scheme[some]
    parts, names = most[scheme], mix(scheme.astype(np.uint64))
    values, keys, owners = mix(found), [], []
    for shift in _DEALINGS:
        begin = np.concatenate(([0], np.cumsum(parts)))
        of = np.repeat(np.arange(len(sets)), parts)
        name = mix(names[of] + (np.arange(len(of)) - begin[of]).astype(np.uint64))
        at = _runs(bounds[sets], sizes[sets])
        place = (values[at] >> np.uint64(shift)).astype(np.int64) & 0xFFFFF
        slot = np.repeat(begin[:-1], sizes[sets]) + place % np.repeat(parts, sizes[sets])
        sums = np.zeros(len(of), np.uint64)
        np.add.at(sums, slot, values[at])
        full = np.bincount(slot, minlength=len(of)) > 0
        keys.append(mix(sums[full] + name[full]))
        owners.append(sets[of[full]])
        again = ~full & (parts[of] <= _FEW)
        sets, parts, names = sets[of[again]], parts[of[again]], name[again]
    keys.append(mix(found[_runs(bounds[sets], first[sets])] ^ np.repeat(names, first[sets])))
    owners.append(np.repeat(sets, first[sets]))
    return np.concatenate(keys), np.concatenate(owners)


def thin_postings(shingles: np.ndarray, sets: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which postings of a batch must travel, and the links (two arrays of sets) that stand for the rest.

    Sizes fall into bands within which any two are compatible. Of the sets that
    share a shingle and a band, the smallest and the largest travel; the others
    are linked to the smallest. A set elsewhere that is compatible with one of them
    is then also compatible with one that travels.
    """
    band = np.searchsorted(_size_bands(int(sizes.max(initial=0)), percent), sizes, "right")
    order = np.lexsort((sets, sizes, band, shingles))
    fresh = np.ones(len(order) + 1, bool)
    fresh[1:-1] = (np.diff(shingles[order]) != 0) | (np.diff(band[order]) != 0)
    first = order[np.flatnonzero(fresh[:-1])][np.cumsum(fresh[:-1]) - 1]
    a, b = sets[order][~fresh[:-1]], sets[first][~fresh[:-1]]
    _, once = np.unique(mix(a.view(np.uint64)) + b.view(np.uint64), return_index=True)
    return order[fresh[:-1] | fresh[1:]], a[once], b[once]


def _candidates(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of a set ``a`` and the smallest set ``b`` at one of its keys.

    Of a key that very many texts have, only some postings travel; its sets are then
    ``tied``: they belong together without a look at their signatures.
    """
    seen = sketch(texts, lambda x: part_keys(*shingle_sets(x, size), percent)[0], rows=1, cells_per_byte=0.3)
    shared = texts.sparkSession.sparkContext.broadcast(seen)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _BATCH):
            found, bounds = shingle_sets(batch.column(0), size)
            names, counts = set_ids(found, bounds), np.diff(bounds).astype(np.int32)
            keys, owner = part_keys(found, bounds, percent)
            once = np.zeros(len(names), bool)
            once[np.unique(names, return_index=True)[1]] = True  # copies post once
            some = once[owner] & shared.value.repeated(keys)  # no other text has the rest
            keys, owner = keys[some].view(np.int64), owner[some]
            _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
            crowded = times[which] > _CROWD
            many, few = np.flatnonzero(crowded), np.flatnonzero(~crowded)
            travel, a, b = thin_postings(keys[many], names[owner[many]], counts[owner[many]], percent)
            travel = np.concatenate((few, many[travel]))
            linked = pa.array(np.concatenate([np.zeros(len(travel), np.int64), b]), mask=np.arange(len(travel) + len(b)) < len(travel))
            columns = [(keys[travel], a), (names[owner[travel]], a), (crowded[travel], np.ones(len(a), bool))]
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in columns), linked], ["part", "a", "tied", "linked"])

    # A row with ``linked`` is a pair already found; it passes the window in a group of its own.
    postings = texts.select("text").mapInArrow(post, "part long, a long, tied boolean, linked long")
    meeting = Window.partitionBy("part", "linked")
    pairs = postings.select("a", F.coalesce("linked", F.min("a").over(meeting)).alias("b"), F.max("tied").over(meeting).alias("tied"))
    return pairs.where("a <> b").distinct()


def _tiles(members: DataFrame) -> DataFrame:
    """``block, set_id, first_id, n`` with a ``tile``: about ``_TILE`` sets of a block that are near in size.

    Only the number of sets of each size is put in order, so a block that holds
    much of the corpus isn't sorted in one task. Sets of one size are dealt by hash.
    """
    sizes = members.groupBy("block", "n").agg(F.count(F.lit(1)).alias("sets"))
    before = F.sum("sets").over(Window.partitionBy("block").orderBy("n")) - F.col("sets")
    place = F.col("before") + F.pmod(F.xxhash64("set_id"), F.col("sets"))
    placed = members.join(sizes.select("block", "n", "sets", before.alias("before")), ["block", "n"])
    return placed.select("block", "set_id", "first_id", "n", F.floor(place / _TILE).cast("int").alias("tile"))


def _tasks(members: DataFrame, percent: int) -> DataFrame:
    """The sets of every pair of tiles that may hold similar ones; ``members`` has ``block, set_id, first_id, n``."""
    members = stored(_tiles(members), "tiles")
    ranges = members.groupBy("block", "tile").agg(F.min("n").alias("low"), F.max("n").alias("high")).withColumnRenamed("tile", "other")
    met = members.join(ranges, "block").where((percent * F.col("n") <= 100 * F.col("high")) & (percent * F.col("low") <= 100 * F.col("n")))
    return met.select("block", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", "set_id", "first_id", "n")


def alike(sizes: np.ndarray, fields: list[np.ndarray], tiles: np.ndarray, percent: int) -> np.ndarray:
    """For each set the place of one that stands for its group; similar sets are in one group.

    The sets are in order of size. If they are of two tiles, only sets of different tiles are compared.
    """
    label = np.arange(len(sizes))
    low = np.searchsorted(100 * sizes, percent * sizes)
    widths = np.array([len(f) for f in fields])
    begin = np.concatenate(([0], np.flatnonzero(np.diff(widths)) + 1, [len(widths)])).tolist()
    levels = [(a, b, np.stack(fields[a:b])) for a, b in zip(begin, begin[1:])]
    across = tiles.min() != tiles.max()
    for i in range(1, len(sizes)):
        for start, end, rows in levels:
            a, b = max(start, int(low[i])), min(end, i)
            if a >= b:
                continue
            own = np.bitwise_xor.reduce(fields[i].reshape(-1, rows.shape[1]))
            apart = np.bitwise_count(rows[a - start : b - start] ^ own).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[a:b] + sizes[i])
            if across:
                near &= tiles[a:b] != tiles[i]
            for group in np.unique(label[a:b][near]).tolist():
                if label[i] == i:
                    label[i] = group
                elif group != label[i]:
                    label[label == group] = label[i]
    return label


def _near_signatures(members: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect all similar sets of each pair of tiles; ``members`` has ``block, first, second, tile, set_id, n, signature``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(rows: pa.Table) -> pa.RecordBatch:
            tiles, ids, sizes = (rows.column(i).to_numpy() for i in (3, 4, 5))
            fields = [np.frombuffer(f, np.uint64) for f in rows.column(6).to_pylist()]
            begin, a, b = [*_begins(rows), len(ids)], [], []
            for start, end in zip(begin, begin[1:]):
                if end - start > 1:
                    a.append(ids[start:end])
                    b.append(a[-1][alike(sizes[start:end], fields[start:end], tiles[start:end], percent)])
            a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            last = _begins(rows)[-1] if len(rows) else 0  # more rows of the last pair of tiles may follow
            if last:
                yield close(rows.slice(0, last))
            rest = rows.slice(last)
        if rest:
            yield close(rest)

    task = ["block", "first", "second"]
    ordered = members.select(*task, "tile", "set_id", "n", "signature").repartition(*task).sortWithinPartitions(*task, "n", "set_id")
    return ordered.mapInArrow(compare, "a long, b long")


def _begins(rows: pa.Table) -> list[int]:
    """Where each run of equal values in the first three columns begins."""
    fresh = np.arange(len(rows)) == 0
    for i in range(3):
        fresh[1:] |= np.diff(rows.column(i).to_numpy()) != 0
    return np.flatnonzero(fresh).tolist()


def search(sets: list[np.ndarray], queries: list[int], targets: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between query and target sets that connect all similar ones among them."""
    if not queries or not targets:
        return []
    every = np.concatenate([sets[t] for t in targets])
    owner = np.repeat(np.arange(len(targets)), [len(sets[t]) for t in targets])
    order = np.argsort(every, kind="stable")
    keys, start, count = np.unique(every[order], return_index=True, return_counts=True)
    owner = owner[order]
    sizes = np.array([len(sets[t]) for t in targets])
    group, at = np.arange(len(sets)), np.array(targets)
    links = []
    for q in queries:
        own = sets[q]
        place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        place = place[keys[place] == own]
        least = needed(len(own), percent)
        if len(place) < least:
            continue
        place = place[np.argsort(count[place], kind="stable")]
        aside = min(least - 1, int(least / (0.01 * math.log2(count[place[-1]] + 1) + 1)))
        short, long = place[: len(place) - aside], np.sort(keys[place[len(place) - aside :]])
        merged = np.bincount(np.concatenate([owner[start[p] : start[p] + count[p]] for p in short.tolist()]), minlength=len(targets))
        near = (merged >= least - aside) & (group[at] != group[q]) & (100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own)))
        for t in np.flatnonzero(near).tolist():
            other = targets[t]
            if group[other] == group[q]:
                continue
            there = sets[other]
            found = np.minimum(np.searchsorted(there, long), len(there) - 1)
            both = int(merged[t]) + int((there[found] == long).sum())
            if 100 * both >= percent * (len(own) + len(there) - both):
                links.append((q, other))
                group[group == group[other]] = group[q]
    return links


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Search every pair of tiles; ``members`` has ``block, first, second, tile, set_id, text``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, tiles, sets = None, [], [], []

        def close() -> pa.RecordBatch:
            first = [i for i, t in enumerate(tiles) if t == key[1]]
            second = first if key[1] == key[2] else [i for i, t in enumerate(tiles) if t == key[2]]
            found = search(sets, second, first, percent)
            return pa.RecordBatch.from_arrays([pa.array([ids[p[i]] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in small_batches(batches, _BATCH):
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            found, bounds = shingle_sets(batch.column(5), size)
            real = set_ids(found, bounds).tolist()
            for i, (now, tile, name) in enumerate(zip(keys, batch.column(3).to_pylist(), batch.column(4).to_pylist())):
                if now != key:
                    if len(ids) > 1:
                        yield close()
                    key, ids, tiles, sets = now, [], [], []
                if real[i] == name:  # another row may share the document's id
                    ids.append(name)
                    tiles.append(tile)
                    sets.append(found[bounds[i] : bounds[i + 1]])
        if len(ids) > 1:
            yield close()

    task = ["block", "first", "second"]
    ordered = members.select(*task, "tile", "set_id", "text").repartition(*task).sortWithinPartitions(*task, "tile", "set_id")
    return ordered.mapInArrow(link, "a long, b long")


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose ids are in ``ids``, and a few more; the others needn't travel to be joined."""
    known = texts.sparkSession.sparkContext.broadcast(BitField.of(ids.select(F.xxhash64(*ids.columns).alias("hash"))))

    @F.pandas_udf("boolean")
    def may_be_known(hashes: pd.Series) -> pd.Series:
        return pd.Series(known.value.has(hashes.to_numpy(np.int64).view(np.uint64)))

    return texts.where(may_be_known(F.xxhash64("doc_id")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id, n_shingles, component_id``.

    Texts are linked if ``100 * shared >= percent * all`` of their distinct
    shingles of ``shingle`` words, with A-Z lower-cased. ``component_id`` is the
    smallest id that links lead to, the row's own included. A text of fewer
    words is one shingle; a null text or one without words has none and is
    linked with nothing. Rows without an id get a null component and link
    nothing, unless a row with an id has the same set.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = stored(_described(texts, shingle), "shingle-sets")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))

    pairs = stored(_candidates(texts, shingle, percent), "candidates")
    loose = pairs.where("not tied")
    stars = loose.select(F.col("b").alias("block"), F.col("a").alias("set_id")).union(loose.select("b", "b").distinct())
    stars = stored(stars.join(sets.where("first_id is not null"), "set_id").select("block", "set_id", "first_id", "n"), "stars")
    signed = _with_ids(described, stars.select("first_id")).select(F.col("doc_id").alias("first_id"), "set_id", "signature")
    near = _near_signatures(_tasks(stars, percent).join(signed, ["first_id", "set_id"]), percent)

    blocks = components(stored(near.union(pairs.where("tied").select("a", "b")), "near-sets"))
    members = blocks.join(sets, F.col("node") == F.col("set_id")).where("first_id is not null")
    members = stored(members.select(F.col("root").alias("block"), "set_id", "first_id", "n"), "blocks")
    tasks = _tasks(members, percent)
    links = _links(tasks.join(_with_ids(texts, members.select("first_id")), F.col("first_id") == F.col("doc_id")), shingle, percent)

    groups = components(stored(links, "links")).join(sets, F.col("node") == F.col("set_id"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component"))
    linked = groups.select("set_id", "root").join(smallest, "root").select("set_id", "component")
    # Stored, so that the last join has shuffles of its own and a set of very many copies can be split over tasks.
    named = stored(sets.join(linked, "set_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component")), "set-components")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return described.join(named, "set_id", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
