"""Find passages of benchmark items in documents, also lightly edited ones.

Texts are compared by their letters and digits alone, A-Z in lower case. A
passage of m characters with at most e edits shares at least m + 1 - q(e + 1) of
its q-grams with the item, close to one diagonal. The search counts shared
q-grams in overlapping bands of diagonals, keeps regions that reach this bound
and verifies them by an alignment within the band.

Text that repeats within a document or item is searched where it stands first. A
q-gram with the same surroundings as an earlier one adds no new passage, so long
stretches of one character cost no more than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.llm.textbytes import ALNUM_CODES, mix, text_slices

GRAM = 12
PASSAGE = 80
# One edit for so many characters of a passage.
CHARACTERS_PER_EDIT = 16
# Text of benchmark items that one pass over the documents looks for.
ITEM_BYTES_PER_PASS = 8 << 20
# Letters on each side of a q-gram that hold every passage it can belong to.
SURROUNDINGS = 8 * GRAM
_FILTER_BITS = 22
_PASSAGES_AT_ONCE = 256


def plain(data: np.ndarray) -> np.ndarray:
    """The letters, digits and non-ASCII bytes of a text, A-Z in lower case."""
    kept = data[ALNUM_CODES[data] != 0]
    return np.where((kept >= 65) & (kept <= 90), kept + 32, kept).astype(np.uint8)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash for each of the text's q-grams of 12 bytes."""
    if len(text) < GRAM:
        return np.zeros(0, np.uint64)
    one = ALNUM_CODES[text]
    factor = np.uint64(0x9E3779B97F4A7C15)
    two = one[:-1] * factor + one[1:]
    four = two[:-2] * (factor ^ np.uint64(2 << 8)) + two[2:]
    eight = four[:-4] * (factor ^ np.uint64(4 << 8)) + four[4:]
    return mix(eight[:-4] * (factor ^ np.uint64(8 << 8)) + four[8:])


def in_new_surroundings(hashes: np.ndarray, at: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether the q-grams at the places ``at`` have surroundings that don't stand earlier
    in their text, which starts at ``begin``. Those close to its start always count."""
    new = np.ones(len(at), bool)
    far = np.flatnonzero(at - begin >= SURROUNDINGS)
    around = np.zeros(len(far), np.uint64)
    for step in range(-SURROUNDINGS, SURROUNDINGS, GRAM):
        place = at[far] + step
        gram = np.where(place < len(hashes), hashes[np.minimum(place, len(hashes) - 1)], np.uint64(0))
        around = mix(around * np.uint64(0x9E3779B97F4A7C15) + gram)
    order = np.lexsort((at[far], around, begin[far]))
    text, around = begin[far][order], around[order]
    new[far[order[1:]]] = (text[1:] != text[:-1]) | (around[1:] != around[:-1])
    return new


def edits_within(passages: np.ndarray, texts: np.ndarray, most: int) -> int:
    """Fewest edits that turn one of the passages into some stretch of its text,
    which is at most a few characters longer; ``most`` + 1 if there are more.

    Passages and texts are the rows of two arrays."""
    places = np.arange(texts.shape[1] + 1, dtype=np.int16)
    rows = np.zeros((len(texts), len(places)), np.int16)
    for i in range(passages.shape[1]):
        after = rows + np.int16(1)
        after[:, 1:] = np.minimum(after[:, 1:], rows[:, :-1] + (texts != passages[:, i, None]))
        rows = np.minimum.accumulate(after - places, axis=1) + places
        near = rows.min(1) <= most
        if not near.all():
            rows, texts, passages = rows[near], texts[near], passages[near]
            if not len(rows):
                return most + 1
    return int(rows.min())


class ItemIndex:
    """The q-grams of benchmark items and where they stand."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.texts = [plain(np.frombuffer((text or "").encode(), np.uint8)) for _, text in items]
        grams = [gram_hashes(text) for text in self.texts]
        places = [np.flatnonzero(in_new_surroundings(g, np.arange(len(g)), np.zeros(len(g), np.int64)))
                  for g in grams]
        counts = np.array([len(p) for p in places], np.int64)
        hashes = np.concatenate([*(g[p] for g, p in zip(grams, places)), np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.arange(len(items)), counts)[order]
        self.places = np.concatenate([*places, np.zeros(0, np.int64)])[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def shared(self, hashes: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the text, item and place in the item of every shared q-gram."""
        at = np.flatnonzero(self.known[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        low = np.searchsorted(self.hashes, hashes[at], side="left")
        times = np.searchsorted(self.hashes, hashes[at], side="right") - low
        at, low, times = at[times > 0], low[times > 0], times[times > 0]
        new = in_new_surroundings(hashes, at, offsets[np.searchsorted(offsets, at, side="right") - 1])
        at, low, times = at[new], low[new], times[new]
        entry = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        return np.repeat(at, times), self.items[entry], self.places[entry]

    def find(self, text: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], int]:
        """Edits of the best passage for each pair of text and item that share one."""
        place, item, start = self.shared(gram_hashes(text), offsets)
        doc = np.searchsorted(offsets, place, side="right") - 1
        inside = place + GRAM <= offsets[doc + 1]
        place, item, start, doc = place[inside], item[inside], start[inside], doc[inside]
        found: dict[tuple[int, int], int] = {}
        if not len(place):
            return found
        width = PASSAGE // CHARACTERS_PER_EDIT + 1
        diagonal = place - start + len(text)
        for shift in (0, width):
            band = (diagonal + shift) // (2 * width)
            order = np.lexsort((start, band, item, doc))
            group = np.flatnonzero(np.diff(doc[order], prepend=-1) | np.diff(item[order], prepend=-1)
                                   | np.diff(band[order], prepend=-1))
            for first, past in zip(group, np.append(group[1:], len(order))):
                rows = order[first:past]
                pair = int(doc[rows[0]]), int(item[rows[0]])
                length = min(PASSAGE, len(self.texts[pair[1]]))
                edits = min(length // CHARACTERS_PER_EDIT, length // GRAM - 1)
                needed = length + 1 - GRAM * (edits + 1)
                if len(rows) < needed or found.get(pair) == 0:
                    continue
                best = self._verify(text, offsets[pair[0]], offsets[pair[0] + 1], pair[1],
                                    start[rows], place[rows], length, edits, needed)
                if best <= edits:
                    found[pair] = min(best, found.get(pair, best))
        return found

    def _verify(self, text, low, high, item, start, place, length, edits, needed) -> int:
        """Fewest edits of a passage among all those of the item that share enough
        q-grams with the band, wherever in them the q-grams stand."""
        whole, best = self.texts[item], edits + 1
        begin = np.arange(max(0, start[0] + GRAM - length),
                          min(start[-1], len(whole) - length) + 1)
        enough = (np.searchsorted(start, begin + length - GRAM, side="right")
                  - np.searchsorted(start, begin, side="left")) >= needed
        begin, shift = begin[enough], place - start
        least, span = shift.min() - edits, length + np.ptp(shift) + 2 * edits
        for part in range(0, len(begin), _PASSAGES_AT_ONCE):
            own = begin[part:part + _PASSAGES_AT_ONCE, None]
            at = own + least + np.arange(span)
            # No letter equals what stands for places outside the document.
            near = np.where((at >= low) & (at < high), text[np.clip(at, 0, len(text) - 1)],
                            np.int16(-1))
            best = min(best, edits_within(whole[own + np.arange(length)], near, edits))
            if not best:
                break
        return best


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: every document and benchmark item that share a passage.

    A passage is 80 letters and digits of the item, or the whole of a shorter
    item, with at most one edit for 16 of them. Items of fewer than 12 letters and
    digits, and NULL or empty texts on either side, match nothing. Repeated rows
    match each; other columns are not read. The benchmark is searched for in
    passes of a bounded size.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES_PER_PASS
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionAll, [
        _one_pass(documents, items, items.where(number == i).collect()) for i in range(passes)])


def _one_pass(documents: DataFrame, items: DataFrame, rows: list) -> DataFrame:
    searched = documents.sparkSession.sparkContext.broadcast(
        [(row["item_id"], row["text"]) for row in rows])
    item_type = items.schema["item_id"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        index = ItemIndex(searched.value)
        for batch in batches:
            docs, found, edits = [], [], []
            for row, data, offsets in text_slices(batch.column("text")):
                inside = np.concatenate([[0], np.cumsum(ALNUM_CODES[data] != 0)])
                for (doc, item), count in index.find(plain(data), inside[offsets]).items():
                    docs.append(row + doc)
                    found.append(index.ids[item])
                    edits.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(docs, pa.int64())),
                 pa.array(found, to_arrow_type(item_type)), pa.array(edits, pa.int32())],
                names=["doc_id", "item_id", "edits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, item_id {item_type.simpleString()}, edits int")
