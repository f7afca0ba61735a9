"""Exact similarity join of documents on their word n-grams (shingles).

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Sets of similar size fall into one size band. There, the range of
shingle hashes is cut into more parts than two linked sets can differ in, so
linked sets agree wholly on some part. Sets that agree on a part make up a tile.
Hashed bitmaps bound every overlap in it from above and cut it down to sets that may
link; of these, sorted arrays are intersected where the bound reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genomeframe.llm.tables import ROW, by_row, kept, perhaps_listed, told_apart, without
from genomeframe.llm.textbytes import SPACE_CODES, mix, text_slices, words
from genomeframe.operators.components import components

BAND_RATIO = 1.5
BITMAP_WORDS = 32
# Shingles that one task of a tile holds; larger tiles are joined chunk by chunk.
CHUNK_SHINGLES = 3_000_000
# How many times more sets fit in a task as bitmaps.
SIGNED = 16


def shingles(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, shingle counts, shingle hashes).

    Hashes are distinct within a text and ascend by their upper half. A text of
    fewer than ``n`` words has one shingle of all its words.
    """
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for row, data, offsets in text_slices(column):
        texts = len(offsets) - 1
        _, word, text = words(data, offsets, SPACE_CODES)
        size = np.bincount(text, minlength=texts)
        begin = np.cumsum(size) - size
        count = max(0, len(word) - n + 1)
        hashes = np.zeros(count, np.uint64)
        for i in range(n):
            hashes += word[i:i + count] * factors[i]
        inside = text[:count] == text[n - 1:n - 1 + count]
        hashes, owner = hashes[inside], text[:count][inside]
        for length in range(1, n):
            short = np.flatnonzero(size == length)
            whole = np.full(len(short), length, np.uint64)
            for i in range(length):
                whole += word[begin[short] + i] * factors[i]
            hashes, owner = np.append(hashes, whole), np.append(owner, short)
        hashes = mix(hashes)
        order = np.argsort((owner.astype(np.uint64) << np.uint64(42)) | (hashes >> np.uint64(22)))
        hashes, owner = hashes[order], owner[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield row, np.bincount(owner[fresh], minlength=texts), hashes[fresh]


def set_hashes(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One hash for each set; 0 for empty sets."""
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        begin = (np.cumsum(counts) - counts)[full]
        total = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), begin)
        result[full] = mix(total + counts[full].astype(np.uint64)) | np.uint64(1)
    return result.view(np.int64)


def band_of(size: int) -> int:
    return int(math.log(size) / math.log(BAND_RATIO) + 1e-9)


def most_different(size: int, percent: int) -> int:
    """In how many elements a set of this size can differ from a linked one."""
    return size * (100 - percent) // percent


def band_parts(band: int, percent: int) -> int:
    """Parts of the hash range for a size band: more than linked sets can differ
    in, and so many that hardly any set has all its elements in that few parts."""
    smallest = max(1, math.floor(BAND_RATIO ** band * percent / 100))
    largest = math.ceil(BAND_RATIO ** (band + 1))
    parts = most_different(largest, percent) + 1
    for size in range(smallest, largest + 1, max(1, (largest - smallest) // 50)):
        differ = most_different(size, percent)
        while differ and (math.lgamma(parts + 1) - math.lgamma(differ + 1) - math.lgamma(
                parts - differ + 1) + size * math.log(differ / parts)) > math.log(1e-4):
            parts += 1
    return parts


def part_keys(counts: np.ndarray, hashes: np.ndarray, percent: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set number and key of every part of every set, in the set's own size band
    and in the next one where a linked set may lie there. Last, how many parts of
    the band the set can do without: it agrees with every linked set on more."""
    own = np.array([band_of(n) if n else -1 for n in counts])
    reach = np.array([band_of(n * 100 // percent) if n else -1 for n in counts])
    sets, keys, spares = [], [], []
    for band, member in ((own, counts > 0), (reach, (reach > own) & (counts > 0))):
        chosen = np.flatnonzero(member)
        if not len(chosen):
            continue
        by_band = {b: band_parts(int(b), percent) for b in np.unique(band[chosen])}
        parts = np.zeros(len(counts), np.uint64)
        parts[chosen] = [by_band[b] for b in band[chosen]]
        owner = np.repeat(np.arange(len(counts)), counts)
        inside = member[owner]
        owner, values = owner[inside], hashes[inside]
        part = ((values >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0)
                               | np.concatenate([[True], part[1:] != part[:-1]]))
        place = (band[owner[first]].astype(np.uint64) << np.uint64(32)) | part[first]
        sets.append(owner[first])
        keys.append(mix(np.add.reduceat(mix(values), first) + mix(place)))
        filled = np.bincount(owner[first], minlength=len(counts))
        spare = np.maximum(filled - most_different(counts, percent) - 1, 0)
        spares.append(spare[owner[first]])
        # Such a set may agree with a linked one on empty parts alone.
        for own_set in np.flatnonzero(member & (filled <= most_different(counts, percent))):
            used = part[first][owner[first] == own_set]
            empty = np.setdiff1d(np.arange(parts[own_set], dtype=np.uint64), used)
            sets.append(np.full(len(empty), own_set))
            keys.append(mix(mix((np.uint64(band[own_set]) << np.uint64(32)) | empty)))
            spares.append(np.zeros(len(empty), np.int64))
    if not sets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(sets), np.concatenate(keys).view(np.int64), np.concatenate(spares)


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int
                ) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile which any chain of links connects.

    Pairs that are connected already aren't compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [np.sort(sets[i]) for i in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    bit = values % np.uint64(64 * BITMAP_WORDS)
    np.bitwise_or.at(bits, (owner, (bit >> np.uint64(6)).astype(np.int64)),
                     np.uint64(1) << (bit & np.uint64(63)))
    group, links = np.arange(len(sets)), []
    for i, own in enumerate(sets):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        near = i + 1 + np.flatnonzero(group[i + 1:last] != group[i])
        if not len(near):
            continue
        # Every bit of one set that the other lacks is an element it lacks.
        missing = np.bitwise_count(bits[i] & ~bits[near]).sum(1, dtype=np.int64)
        most = sizes[i] - missing
        near = near[100 * most >= percent * (sizes[i] + sizes[near] - most)]
        for j in near:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(own, sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def signature(hashes: np.ndarray) -> np.ndarray:
    """The size of a set and a bitmap of its elements, at least twice as many bits."""
    words_used = max(BITMAP_WORDS, (1 << (2 * len(hashes) - 1).bit_length()) // 64)
    bits = np.zeros(words_used + 1, np.uint64)
    bits[0] = len(hashes)
    bit = hashes % np.uint64(64 * words_used)
    np.bitwise_or.at(bits[1:], (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return bits


def tied_sets(ids: np.ndarray, signatures: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets which chains of possible links connect, as far as the
    bitmaps tell."""
    order = np.argsort([s[0] for s in signatures], kind="stable")
    ids, sizes = ids[order], np.array([signatures[i][0] for i in order], np.int64)
    bits = np.zeros((len(ids), min(map(len, signatures)) - 1), np.uint64)
    for row, number in enumerate(order):
        # A bitmap of half the width is the union of a wider one's halves.
        np.bitwise_or.reduce(signatures[number][1:].reshape(-1, bits.shape[1]), 0, out=bits[row])
    group, ties = np.arange(len(ids)), []
    for i in range(len(ids)):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        near = i + 1 + np.flatnonzero(group[i + 1:last] != group[i])
        most = sizes[i] - np.bitwise_count(bits[i] & ~bits[near]).sum(1, dtype=np.int64)
        near = near[100 * most >= percent * (sizes[i] + sizes[near] - most)]
        # One pair for each group that is tied on.
        for j in near[np.unique(group[near], return_index=True)[1]]:
            ties.append((int(ids[i]), int(ids[j])))
            group[group == group[j]] = group[i]
    return ties


def _tiles(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, root``: sets that may link, by the tile they belong to.

    Common passages make unrelated sets agree on parts. So each set leaves out the parts
    that most sets have, as many as it can do without. Of all parts on which two linked
    sets agree, both keep at least the one that the fewest sets have.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, counts, hashes in shingles(batch.column("text"), n):
                ids = set_hashes(counts, hashes)
                # Copies within a run of texts give their keys once.
                once = np.zeros(len(counts), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                hashes = hashes[np.repeat(once, counts)]
                own, key, spare = part_keys(counts[once], hashes, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(ids[once][own]), pa.array(spare, pa.int32())],
                    names=["key", "id", "spare"])

    same = Window.partitionBy("key")
    shared = kept(documents.select("text").mapInArrow(keys, "key bigint, id bigint, spare int")
                  .select("*", F.count(F.lit(1)).over(same).alias("times"),
                          F.min("id").over(same).alias("least"), F.max("id").over(same).alias("most"))
                  .where("least != most").select("key", "id", "spare", "times").distinct())
    # Where a set can do without as many parts in both of its bands, they count as one.
    place = F.row_number().over(Window.partitionBy("id", "spare").orderBy(F.desc("times"), "key"))
    left = shared.withColumn("place", place).where("place > spare")
    return components(left.select(F.min("id").over(same.orderBy("id")).alias("a"), F.col("id").alias("b")))


def _places(members: DataFrame, percent: int, chunk: int) -> DataFrame:
    """``doc_id, id, places``: where each set of ``members`` meets those it may link with.

    A tile is cut by size: sets of one level and of the next meet, as linked sets are at
    most one level apart. Where these hold more than ``chunk`` shingles, they are dealt
    into chunks by a hash.
    """
    width = math.log(100 / percent) + 1e-3
    level = F.floor(F.ln("n_shingles") / width)
    sets = members.withColumn("level", level).withColumn(
        "band", F.explode(F.array(level, level - 1)))
    chunks = (sets.groupBy("root", "band")
              .agg(F.ceil(F.sum("n_shingles") / F.lit(chunk)).cast("int").alias("chunks"),
                   F.count(F.lit(1)).alias("sets"), F.count_if(F.col("level") == F.col("band")).alias("own"))
              .where("sets > 1 AND own > 0").select("root", "band", "chunks"))
    own_chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("chunk")
    return sets.join(chunks, ["root", "band"]).groupBy("doc_id", "id").agg(
        F.collect_list(F.struct("root", "band", own_chunk, "chunks")).alias("places"))


def _pairs(documents: DataFrame, members: DataFrame, n: int, percent: int, chunk: int, pack, find
           ) -> DataFrame:
    """``a, b``: pairs that ``find(ids, packed sets, percent)`` gives within each tile.

    ``members`` names for each set its tile and one document that has it; ``pack`` makes
    of a set what tasks need to know of it.
    """
    placed = kept(_places(members, percent, chunk))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("id").to_numpy()
            for row, counts, hashes in shingles(batch.column("text"), n):
                ends = np.cumsum(counts)
                same = set_hashes(counts, hashes) == wanted[row:row + len(counts)]
                own = pa.array(row + np.flatnonzero(same))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("places").take(own), batch.column("id").take(own),
                     pa.array([pack(hashes[ends[i] - counts[i]:ends[i]]).tobytes()
                               for i in np.flatnonzero(same)], pa.binary())],
                    names=["places", "id", "hashes"])

    def join(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        sets = [np.frombuffer(table["hashes"][int(i)].as_py(), np.uint64) for i in first]
        links = np.array(find(ids, sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": np.ascontiguousarray(links[:, 0]),
                         "b": np.ascontiguousarray(links[:, 1])})

    candidates = perhaps_listed(documents.select("doc_id", "text"), placed, "doc_id", "placed").where("placed")
    loaded = (candidates.join(placed, "doc_id").select("places", "id", "text")
              .mapInArrow(load, "places array<struct<root: bigint, band: bigint, chunk: int, chunks: int>>, "
                                "id bigint, hashes binary"))
    # Each chunk meets every other chunk of its place, and itself, in one task.
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (loaded.select("id", "hashes", F.inline("places"))
            .withColumn("other", other)
            .withColumn("low", F.least("chunk", "other"))
            .withColumn("high", F.greatest("chunk", "other"))
            .select("root", "band", "low", "high", "id", "hashes")
            .groupBy("root", "band", "low", "high").applyInArrow(join, "a bigint, b bigint"))


def find_groups(documents: DataFrame, n: int = 5, percent: int = 80,
                chunk: int = CHUNK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words end at white space, A-Z count as a-z, and a set holds the distinct runs
    of ``n`` words; a shorter text is one shingle. Documents link when their sets'
    Jaccard similarity is at least ``percent`` hundredths. ``component_id`` is the
    smallest ``doc_id`` that a chain of links reaches. NULL, empty and blank texts
    have no shingles and link with nothing, nor do rows without ``doc_id``, whose
    ``component_id`` is NULL. Repeated rows each give a row; other columns are not
    read.
    """
    documents = documents.select("doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(counts, set_hashes(counts, hashes))
                     for _, counts, hashes in shingles(batch.column("text"), n)]
            counts, ids = zip(*found) if found else ([np.zeros(0, int)], [np.zeros(0, int)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(counts)),
                 pa.array(np.concatenate(ids))], names=["doc_id", "n_shingles", "id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = kept(documents.mapInArrow(measure, f"doc_id {kind}, n_shingles bigint, id bigint"))
    distinct = (sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                .groupBy("id", "n_shingles").agg(F.min("doc_id").alias("doc_id")))
    tiles = _tiles(documents.where(F.col("doc_id").isNotNull()), n, percent)
    members = kept(distinct.join(tiles.withColumnRenamed("node", "id"), "id"))
    # Common passages tie unrelated sets together. Bitmaps part them before whole sets meet.
    ties = components(_pairs(documents, members, n, percent, SIGNED * chunk, signature, tied_sets))
    members = kept(members.drop("root").join(ties.withColumnRenamed("node", "id"), "id"))
    groups = components(_pairs(documents, members, n, percent, chunk, lambda hashes: hashes, linked_sets))
    classes = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "n_shingles", "doc_id", F.coalesce("root", "id").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "root").select("id", "n_shingles", "component_id")
    return sets.join(named, ["id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
            "component_id", "doc_id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, without near duplicates: of each group one row
    stays, that with the smallest ``doc_id``. Rows without ``doc_id`` are compared
    too and come last; of rows that share one any may stay."""
    documents = told_apart(documents)
    groups = kept(find_groups(by_row(documents), n, percent))
    order = F.struct(F.col("own_id").isNull().alias("none"), "own_id", "doc_id")
    first = (groups.join(documents.select(F.col(ROW).alias("doc_id"), F.col("doc_id").alias("own_id")),
                         "doc_id")
             .groupBy("component_id").agg(F.min(order)["doc_id"].alias("doc_id")))
    return without(documents, groups.join(first, "doc_id", "left_anti"))
