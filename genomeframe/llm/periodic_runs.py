"""Find stretches of words that repeat with a period, and collapse them.

Every run of period ``q`` holds a Lyndon word of ``q`` words under one of two
orders of the words, the second being the first reversed, and no longer Lyndon
word starts where that one does. Grouping suffixes from the greatest group to the
least, as the first phase of a linear-time suffix sorter does, gives the longest
Lyndon word at every place. Each is then extended to both sides as far as its
period holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.llm.textbytes import mix

# Shortest run, in words, unless the caller asks for another.
LEAST_WORDS = 12
# Texts are searched together until they hold this many words.
WORDS_TOGETHER = 100_000

_PRIME = np.uint64(2**61 - 1)
_BASE = 1_480_390_652_174_939_307
_LOW30, _LOW31 = np.uint64(2**30 - 1), np.uint64(2**31 - 1)
_30, _31, _61 = np.uint64(30), np.uint64(31), np.uint64(61)


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes stand in groups by the Lyndon word they are known to begin with. The
    greatest group is finished first. Before each of its suffixes stands the
    nearest one of a lesser group; its word grows by the group's word, once for
    each suffix that it is nearest to, and it moves to a new group just above its
    old one.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    firsts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    numbers = np.empty(count, np.int64)
    numbers[order] = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=count))
    group = numbers.tolist()
    ordered, ends = order.tolist(), [*firsts[1:].tolist(), count]
    members = [ordered[a:b] for a, b in zip(firsts.tolist(), ends)]
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    length = [1] * count
    # Neighbours among the suffixes not finished; place -1 is the last list entry.
    left, right = list(range(-1, count)), [*range(1, count + 1), 0]
    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = ()
        if own:
            size = length[own[0]]
            grown: dict[tuple[int, int], list[int]] = {}
            last, times = -1, 0
            for i in own:
                before, after = left[i], right[i]
                right[before], left[after] = after, before
                if before == last:
                    times += 1
                    continue
                if last >= 0:
                    grown.setdefault((group[last], times), []).append(last)
                last, times = before, 1
            if last >= 0:
                grown.setdefault((group[last], times), []).append(last)
            for old, times in sorted(grown, reverse=True):
                moved, new, upper = grown[old, times], len(members), above[old]
                members.append(moved)
                below.append(old)
                above.append(upper)
                below[upper] = above[old] = new
                for i in moved:
                    group[i] = new
                    length[i] += times * size
        current = below[current]
    return np.array(length, np.int64)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo 2^61 - 1."""
    high, low, other_high, other_low = a >> _31, a & _LOW31, b >> _31, b & _LOW31
    middle = low * other_high + high * other_low
    total = (((high * other_high) << np.uint64(1)) + (middle >> _30)
             + ((middle & _LOW30) << _31) + low * other_low)
    total = (total & _PRIME) + (total >> _61)
    return np.where(total >= _PRIME, total - _PRIME, total)


class Extensions:
    """How far two places of a sequence agree, by hashes of its prefixes."""

    def __init__(self, symbols: np.ndarray):
        self.powers = np.ones(1, np.uint64)
        while len(self.powers) <= len(symbols):
            factor = np.uint64(pow(_BASE, len(self.powers), int(_PRIME)))
            self.powers = np.concatenate([self.powers, _times(self.powers, factor)])
        terms = _times(symbols.astype(np.uint64) + np.uint64(1), self.powers[:len(symbols)])
        high = np.cumsum(terms >> _31, dtype=np.uint64) % _PRIME
        low = np.cumsum(terms & _LOW31, dtype=np.uint64) % _PRIME
        self.prefixes = np.concatenate([
            np.zeros(1, np.uint64), (_times(high, np.uint64(1) << _31) + low) % _PRIME])

    def _agree(self, start: np.ndarray, past: np.ndarray, period: np.ndarray) -> np.ndarray:
        def piece(a, b):
            return (self.prefixes[b] + _PRIME - self.prefixes[a]) % _PRIME
        return (_times(piece(start, past), self.powers[period])
                == piece(start + period, past + period))

    def reach(self, start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words right and left of ``start`` agree with those a period on."""
        size = len(self.prefixes) - 1
        right, left = np.zeros_like(start), np.zeros_like(start)
        step = 1 << max(0, size.bit_length() - 1)
        while step:
            longer = right + step
            fits = np.flatnonzero(start + longer + period <= size)
            good = fits[self._agree(start[fits], start[fits] + longer[fits], period[fits])]
            right[good] += step
            longer = left + step
            fits = np.flatnonzero(longer <= start)
            good = fits[self._agree(start[fits] - longer[fits], start[fits], period[fits])]
            left[good] += step
            step >>= 1
        return right, left


def runs_of(symbols: np.ndarray, separators: int = 0, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period.

    ``symbols`` are numbers from 0, of which the first ``separators`` stand once each,
    before every part of the sequence; no Lyndon word and no run crosses them. A run
    is as long as its smallest period holds, at least twice that period and at least
    ``least``.
    """
    extensions, found = Extensions(symbols), []
    turned = np.where(symbols < separators, symbols, separators + symbols.max(initial=0) - symbols)
    for ordered in (symbols, turned):
        period = lyndon_lengths(ordered)
        start = np.flatnonzero(2 * period <= len(symbols))
        period = period[start]
        # Only a word that a neighbour agrees with, one period on, can extend.
        end = start + period
        able = ((start > 0) & (symbols[start - 1] == symbols[end - 1])) | (
            (end < len(symbols)) & (symbols[start] == symbols[np.minimum(end, len(symbols) - 1)]))
        start, period = start[able], period[able]
        right, left = extensions.reach(start, period)
        length = left + period + right
        real = length >= np.maximum(2 * period, least)
        found.append(np.stack([start - left, period, length], 1)[real])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _repeating(codes: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Places of words that lie in ``width`` words which stand twice in their text.

    A run of at least ``2 * width`` words is made up of such places.
    """
    if len(codes) < width:
        return np.zeros(0, np.int64)
    grams = mix(text[:len(codes) - width + 1].astype(np.uint64))
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(grams)]
    inside = np.flatnonzero(text[:len(grams)] == text[width - 1:])
    order = inside[np.argsort(grams[inside])]
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    change = np.zeros(len(codes) + 1, np.int64)
    twice = np.unique(np.concatenate([order[same], order[same + 1]]))
    change[twice] += 1
    change[twice + width] -= 1
    return np.flatnonzero(np.cumsum(change))


def word_runs(texts: list[list[bytes]], least: int = LEAST_WORDS
              ) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the row ``start, length, period`` of every run of words."""
    sizes = np.array([len(words) for words in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    codes = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, len(text)).view(np.uint64)
    places = _repeating(codes, text, -(-least // 2))
    if not len(places):
        return places, np.zeros((0, 3), np.int64)
    opens = (np.diff(places, prepend=-2) > 1) | (np.diff(text[places], prepend=-1) > 0)
    shift = np.cumsum(opens)
    symbols = np.zeros(len(places) + shift[-1], np.int64)
    symbols[np.flatnonzero(opens) + np.arange(shift[-1])] = np.arange(shift[-1])
    at = np.arange(len(places)) + shift
    symbols[at] = np.unique(codes[places], return_inverse=True)[1] + shift[-1]
    runs = runs_of(symbols, int(shift[-1]), least)
    start = places[np.searchsorted(at, runs[:, 0])]
    runs[:, 0] = start - (np.cumsum(sizes) - sizes)[text[start]]
    return text[start], runs


def _collapsed(texts: list[list[bytes]], least: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Each text without what its runs repeat; the number of its runs; all runs."""
    owner, runs = word_runs(texts, least)
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)
    for number in np.flatnonzero(counts):
        own, words = runs[ends[number] - counts[number]:ends[number]], texts[number]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, own[:, 0] + own[:, 2], 1)
        np.add.at(change, own[:, 0] + own[:, 1], -1)
        texts[number] = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return [b" ".join(words) for words in texts], counts, runs


def collapse_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, runs, text`` for every document.

    Words end at white space. ``runs`` lists every run of at least ``least`` words as
    ``start, length, period``, counted in words from 0, by start, then period. ``text``
    keeps the words that no run holds after its first period, joined by one space.
    A run repeats at least twice and isn't part of a longer one of its period. NULL,
    empty and blank texts have no runs and an empty text. Each row gives a row,
    whatever its ``doc_id``; other columns are not read. A text is worked on whole in
    one task, in memory in proportion to its length.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, row, words, size = batch.column("text").cast(pa.large_binary()), 0, [], 0
            for number, text in enumerate(column, 1):
                words.append((text.as_py() or b"").split())
                size += len(words[-1])
                if size < WORDS_TOGETHER and number < len(column):
                    continue
                texts, counts, runs = _collapsed(words, least)
                values = pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)], fields=list(run))
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(words)),
                     pa.ListArray.from_arrays(ends, values), pa.array(texts, pa.string())],
                    names=["doc_id", "runs", "text"])
                row, words, size = number, [], 0

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, "
                  "period: bigint>>, text string")


def run_digest(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The number of runs of every document, its longest run and digests of all.

    The columns are ``doc_id, n_runs, start, length, period, exponent_milli,
    runs_sha256, collapsed_sha256``. The longest run (of equals the first, then the
    one of least period) is NULL where there is none; ``exponent_milli`` tells how
    often it repeats, in thousandths. Odd rows are treated as in :func:`collapse_runs`.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(documents, least).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period"))
                    .alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
