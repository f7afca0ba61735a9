"""Remove passages that stand more than once in a corpus, byte for byte.

A passage of 200 bytes is filed under its anchor, the 32-byte string in it with
the smallest hash, so equal passages share an anchor wherever they stand. Only
text around anchors that occur twice is compared: a task gathers it, sorts its
suffixes and reads earlier matches off the suffix order. There a suffix's nearest
neighbours with a smaller position hold its longest previous match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType, StructField, StructType

from genomeframe.llm.tables import ROW, kept, perhaps_listed, told_apart
from genomeframe.llm.textbytes import binary_bytes, byte_codes, mix, text_bytes, text_slices

PASSAGE = 200
ANCHOR = 32
# An anchor with more places than this is common; its passages are counted one by one.
COMMON_ANCHOR = 20_000
# Text whose suffixes are sorted together.
SORTED_BYTES = 2 << 20

_CODES = np.where(byte_codes(b"") == 0, np.uint64(1), byte_codes(b""))
_CODES[65:91] = mix(_CODES[97:123])  # letters keep their case here
_BLOCK = 1 << 17
_PLACE = np.uint64((1 << 18) - 1)
# A document's place in the order of ids, and its row number, which tells it apart.
KEY = ["__place", ROW]
KEY_TYPES = f"__place bigint, {ROW} bigint"


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash for each string of ``length`` bytes (at least 32) in the data."""
    hashes, width = _CODES[data], 1
    while width < length:
        step = min(width, length - width)
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * width)
        hashes = hashes[:-step] * factor + hashes[step:]
        width += step
    return mix(hashes)


def anchored_runs(data: np.ndarray, offsets: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages by anchor: the first start, the number of starts and the anchor's
    hash of each run of neighbouring passages that share one anchor place."""
    long = np.diff(offsets) >= 1
    ends = offsets[1:][long]
    cut = np.zeros(len(data) + 1, np.int32)
    np.add.at(cut, np.maximum(ends - PASSAGE + 1, offsets[:-1][long]), 1)
    np.add.at(cut, ends, -1)
    whole = np.cumsum(cut)[:-1] == 0
    window = PASSAGE - ANCHOR + 1
    found = []
    for block in range(0, max(0, len(data) - PASSAGE + 1), _BLOCK):
        hashes = string_hashes(data[block:block + _BLOCK + PASSAGE - 1], ANCHOR)
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & _PLACE).astype(np.int64)
        place[~whole[block:block + len(place)]] = -1
        first = np.flatnonzero(np.diff(place, prepend=-2))
        count = np.diff(first, append=len(place))
        real = place[first] >= 0
        found.append((first[real] + block, count[real], hashes[place[first[real]]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(part) for part in zip(*found))


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` ordered by their first ``depth`` bytes, then by
    position, and for each whether it agrees with the one before on all of them.

    Ranks by 8 bytes are doubled until they cover the depth.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.ndarray(len(text), ">u8", padded.tobytes(), 0, (1,)).astype(np.uint64)
    width = 8
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(len(text) + depth, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        rank[len(text):] = 0
        step = min(width, depth - width)
        keys = rank[:len(text)] * (len(text) + 1) + rank[step:len(text) + step]
        width += step
        if width == depth:
            break
    keys = keys[starts]
    order = np.argsort(keys, kind="stable")
    return order, np.diff(keys[order], prepend=-1) == 0


def repeated_spans(segments: pa.Array, copies: np.ndarray, first_only: bool
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages that occur elsewhere: before (``first_only``) or anywhere.

    Gives for each run its segment, its first start there and the one past its
    last. Segments are distinct and come in the order of their first places.
    """
    text, bounds = binary_bytes(segments)
    begin, counts = bounds[:-1], np.diff(bounds) - PASSAGE + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    starts = np.arange(len(owner)) - first[owner] + begin[owner]
    order, same = suffix_order(text, starts, PASSAGE)
    # Equal passages stand side by side in the order of their positions, so the
    # previous smaller position that matches a passage is the one just before it.
    repeated = np.zeros(len(starts) + 1, bool)
    repeated[order] = same
    if not first_only:
        repeated[order[:-1]] |= same[1:]
        repeated[:-1] |= (copies > 1)[owner]
    opens, ends = repeated[:-1].copy(), repeated[:-1].copy()
    opens[1:] &= ~repeated[:-2] | (owner[1:] != owner[:-1])
    ends[:-1] &= ~repeated[1:-1] | (owner[1:] != owner[:-1])
    opens, ends = np.flatnonzero(opens), np.flatnonzero(ends)
    return owner[opens], opens - first[owner[opens]], ends + 1 - first[owner[opens]]


def _compare(table: pa.Table, first_only: bool) -> pa.RecordBatch:
    """Spans to remove, from the segments of whole anchors."""
    order = np.lexsort([table[c].to_numpy() for c in ("start", ROW, "__place")])
    table = table.take(pa.array(order))
    places = np.stack([table[c].to_numpy() for c in (*KEY, "start")])
    fresh = np.ones(len(order), bool)
    fresh[1:] = (places[:, 1:] != places[:, :-1]).any(0)
    table = table.filter(pa.array(fresh))
    coded = table["segment"].combine_chunks().dictionary_encode()
    number = coded.indices.to_numpy()
    copies = np.bincount(number)
    owner, begin, past = repeated_spans(coded.dictionary, copies, first_only)
    times = np.bincount(owner, minlength=len(copies))
    lead = np.cumsum(times) - times
    whole = np.zeros(len(number), bool)
    if first_only:  # each passage of a later copy of a segment has come before
        whole[:] = True
        whole[np.unique(number, return_index=True)[1]] = False
    own = np.where(whole, 0, times[number])
    rows = np.repeat(np.arange(len(number)), own)
    span = np.arange(len(rows)) - np.repeat(np.cumsum(own) - own, own) + lead[number[rows]]
    later = np.flatnonzero(whole)
    sizes = np.diff(binary_bytes(coded.dictionary)[1]) - PASSAGE + 1
    rows = np.append(rows, later)
    starts = table["start"].to_numpy()[rows].astype(np.int64)
    begin = starts + np.append(begin[span], np.zeros(len(later), np.int64))
    past = starts + np.append(past[span], sizes[number[later]]) + PASSAGE - 1
    taken = table.select(KEY).take(pa.array(rows))
    return pa.RecordBatch.from_arrays(
        [*(taken[c].combine_chunks() for c in KEY), pa.array(begin), pa.array(past)],
        names=[*KEY, "begin", "past"])


def find_repeats(keyed: DataFrame, first_only: bool, common: int = COMMON_ANCHOR) -> DataFrame:
    """``begin, past`` after the key columns: bytes to remove from each keyed document.

    ``keyed`` holds the two key columns and a struct ``row`` with the text. With
    ``first_only`` the first occurrence of each passage stays, else none does.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                start, count, anchor = anchored_runs(data, offsets)
                doc = np.searchsorted(offsets, start, side="right") - 1
                own = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), *(batch.column(c).take(own) for c in KEY),
                     pa.array((start - offsets[doc]).astype(np.int32)),
                     pa.array(count.astype(np.int32))],
                    names=["anchor", *KEY, "start", "count"])

    found = keyed.select(*KEY, F.col("row.text").alias("text")).where(
        F.octet_length("text") >= PASSAGE).mapInArrow(
        runs, f"anchor bigint, {KEY_TYPES}, start int, count int")
    twice = kept(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1"))
    # Most anchors stand once; a filter drops their runs before the join shuffles the rest.
    repeated = perhaps_listed(found, twice, "anchor", "__twice").where("__twice").drop("__twice")
    shared = (repeated.join(twice, "anchor").groupBy(*KEY)
              .agg(F.collect_set(F.struct("anchor", "start", "count", "places")).alias("runs")))
    # The whole row goes along, so that this join and the one that cuts the texts
    # read the same shuffle of the documents.
    around = keyed.join(shared, KEY)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("row").field("text"))
            runs = batch.column("runs")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            anchor, start, count, places = (x.to_numpy() for x in runs.flatten().flatten())
            few = places <= common
            rows, anchor, start, count = rows[few], anchor[few], start[few], count[few]
            begin = offsets[rows] + start
            for part in range(0, len(rows), 20_000):
                own = slice(part, part + 20_000)
                taken = pa.array(rows[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[own]), *(batch.column(c).take(taken) for c in KEY),
                     pa.array(start[own]),
                     pa.array([data[a:a + n + PASSAGE - 1].tobytes()
                               for a, n in zip(begin[own], count[own])], pa.binary())],
                    names=["anchor", *KEY, "start", "segment"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < SORTED_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if whole:
                yield _compare(table.slice(0, whole), first_only)
            waiting = table.slice(whole).combine_chunks().to_batches()
            size = sum(b.nbytes for b in waiting) if whole else 0
        if waiting:
            yield _compare(pa.Table.from_batches(waiting), first_only)

    rare = (around.mapInArrow(segments, f"anchor bigint, {KEY_TYPES}, start int, segment binary")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, f"{KEY_TYPES}, begin bigint, past bigint"))
    return rare.unionAll(_common_repeats(around, first_only, common))


def _common_repeats(around: DataFrame, first_only: bool, common: int) -> DataFrame:
    """Spans around common anchors. Each passage is counted by a 128-bit hash, which
    adds up within every task before the shuffle, so no task meets all its copies."""
    often = around.withColumn("runs", F.filter("runs", lambda r: r["places"] > common)).where(
        F.size("runs") > 0)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("row").field("text"))
            for row, runs in enumerate(batch.column("runs").to_pylist()):
                text = data[offsets[row]:offsets[row + 1]]
                starts = np.unique(np.concatenate(
                    [np.arange(r["start"], r["start"] + r["count"]) for r in runs]))
                one = string_hashes(text, PASSAGE)[starts]
                two = string_hashes(text[::-1], PASSAGE)[::-1][starts]
                own = pa.array(np.full(len(starts), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     *(batch.column(c).take(own) for c in KEY), pa.array(starts)],
                    names=["one", "two", *KEY, "start"])

    every = often.mapInArrow(passages, f"one bigint, two bigint, {KEY_TYPES}, start bigint"
                             ).withColumn("at", F.struct(*KEY, "start"))
    known = (every.groupBy("one", "two").agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .where("first != last"))
    repeated = every.join(known, ["one", "two"])
    if first_only:
        repeated = repeated.where("at != first")
    return repeated.select(*KEY, F.col("start").alias("begin"),
                           (F.col("start") + PASSAGE).alias("past"))


DIGEST = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
          StructField("n_spans", LongType()), StructField("kept_sha256", StringType())]


def _with_cuts(documents: DataFrame, first_only: bool, common: int) -> DataFrame:
    """Each document as a struct ``row`` with the bytes to cut from its text."""
    number = (F.col("doc_id").cast("bigint")
              if isinstance(documents.schema["doc_id"].dataType, IntegralType)
              else F.xxhash64("doc_id"))
    # Both joins below read one shuffle of the documents, so this says first what an inner
    # join would add by itself.
    keyed = told_apart(documents).where(F.col(ROW).isNotNull()).select(
        F.coalesce(number, F.lit(-2**63)).alias("__place"), ROW,
        F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"))
    cuts = (find_repeats(keyed, first_only, common).groupBy(*KEY)
            .agg(F.collect_list(F.struct("begin", "past")).alias("cuts")))
    return keyed.join(cuts, KEY, "left")


def _kept_parts(text: bytes, cuts: list[dict] | None) -> tuple[list[bytes], int]:
    """What stays of a text and how many separate stretches are removed."""
    parts, at, spans = [], 0, 0
    for begin, past in sorted((c["begin"], c["past"]) for c in cuts or ()):
        if begin > at or not spans:
            parts.append(text[at:begin])
            spans += 1
        at = max(at, past)
    return [*parts, text[at:]], spans


def repeat_digest(documents: DataFrame, first_only: bool = False, common: int = COMMON_ANCHOR
                  ) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every document.

    Every byte within a passage of 200 bytes that also starts elsewhere, in the
    same or another document, is removed; with ``first_only`` the first such
    passage in the order of ``doc_id`` stays. NULL and empty texts have no bytes.
    Every row is a document of its own, also without ``doc_id`` or with a repeated
    one. Other columns are not read.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            document = batch.column("row")
            for text, cuts in zip(document.field("text"), batch.column("cuts")):
                data = (text.as_py() or "").encode()
                parts, spans = _kept_parts(data, cuts.as_py())
                kept = b"".join(parts)
                rows.append((len(data), len(data) - len(kept), spans,
                             hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [document.field("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.string())],
                names=["doc_id", *(field.name for field in DIGEST)])

    documents = documents.select("doc_id", "text")
    return _with_cuts(documents, first_only, common).mapInArrow(
        digest, StructType([documents.schema["doc_id"], *DIGEST]))


def remove_repeats(documents: DataFrame, first_only: bool = True, common: int = COMMON_ANCHOR
                   ) -> DataFrame:
    """The documents, all columns, with repeated passages cut from their texts.

    Passages and odd rows are treated as in :func:`repeat_digest`. A character of
    which only some bytes are removed goes whole; a NULL text stays NULL.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column("row")
            columns, names = document.flatten(), [f.name for f in document.type]
            at = names.index("text")
            texts = [text.as_py() if cuts.as_py() is None else
                     "".join(part.decode(errors="ignore")
                             for part in _kept_parts(text.as_py().encode(), cuts.as_py())[0])
                     for text, cuts in zip(columns[at], batch.column("cuts"))]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return _with_cuts(documents, first_only, common).mapInArrow(cut, documents.schema)
