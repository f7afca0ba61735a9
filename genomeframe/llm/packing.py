"""Pack tokenised documents into training sequences with little padding.

Documents are cut into pieces of the sequence length, one shorter piece of whole
grains (64 tokens) and a tail of less than a grain. Which pieces share a sequence
is a cutting-stock problem over the histogram of piece lengths. There are only
about 80 lengths whatever the corpus, and tails fill what other pieces leave.
Column generation solves the problem's linear program: the program's prices go
into a knapsack, whose best filling is the next pattern. The rounded patterns are
then filled with the pieces of each length in the order of their numbers.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.llm.tables import kept, numbered

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
# Parts of a sequence whose multiples are the usual piece lengths.
GRAINS = 16
# The linear program stops within this part of its lower bound.
GAP = 0.0005
MOST_PATTERNS_TRIED = 6000

# How the tokenizer splits texts before it merges bytes.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
# Characters on whose classes all versions of Unicode agree.
COMMON_TEXT = re.compile(r"[\n\r\t\x20-\x7e¡-ɏ–-„…€]*+")


class Encoder:
    """Token ids as the ``tokenizers`` library gives them for a tokenizer file.

    Texts of common Western characters go through the same merges in ``tiktoken``,
    which is several times as fast; all others through ``tokenizers`` itself.
    """

    def __init__(self, text: str):
        import json

        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(text)
        model = json.loads(text)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): rank
                 for token, rank in model["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=special)
        self.special = tuple(special)

    def ids(self, text: str) -> np.ndarray:
        if COMMON_TEXT.fullmatch(text) and not any(s in text for s in self.special):
            found = self.fast.encode_ordinary(text)
        else:
            found = self.whole.encode(text, add_special_tokens=False).ids
        return np.array(found, "<u4")


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_documents(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS
                  ) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens``, one row for each piece."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    grain = max(1, size // GRAINS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), np.array([END_OF_TEXT], "<u4"))
                tail = len(ids) - len(ids) % grain
                for start in sorted({*range(0, len(ids), size), tail} - {len(ids)}):
                    piece = ids[start:min(start + size, tail if start < tail else len(ids))]
                    rows.append(row)
                    pieces.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            table = np.array(pieces, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *(pa.array(np.ascontiguousarray(column)) for column in table.T)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def sequence_cost(tokens: int, size: int = SEQUENCE_TOKENS) -> int:
    """Tokens that a sequence takes once padded: a power of two isn't padded."""
    return tokens if tokens & (tokens - 1) == 0 else size


def best_filling(prices: np.ndarray, lengths: np.ndarray, costs: np.ndarray
                 ) -> tuple[float, np.ndarray]:
    """The filling with the highest price per cost, as that ratio and the number of
    pieces of each length. ``lengths`` ascend; ``costs[s]`` is the cost of s tokens."""
    size = len(costs) - 1
    value, last = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64)
    value[0] = 0
    fitting = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for total in range(1, size + 1):
        if count := fitting[total]:
            choices = prices[:count] + value[total - lengths[:count]]
            last[total] = best = int(choices.argmax())
            value[total] = choices[best]
    total = int(np.argmax(value[1:] / costs[1:])) + 1
    ratio, filling = value[total] / costs[total], np.zeros(len(lengths), np.int64)
    while total:
        filling[last[total]] += 1
        total -= lengths[last[total]]
    return float(ratio), filling


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, size: int = SEQUENCE_TOKENS
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a row each, pieces by length) and how often the linear program
    uses each, so that all pieces are placed at nearly the least padding."""
    costs = np.array([1, *(sequence_cost(s, size) for s in range(1, size + 1))], float)
    patterns = np.diag(size // lengths)
    cost = np.array([costs[p @ lengths] for p in patterns])
    inverse = np.diag(1 / np.diag(patterns).astype(float))
    used = inverse @ demand
    for _ in range(MOST_PATTERNS_TRIED):
        prices = cost @ inverse
        ratio, pattern = best_filling(prices, lengths, costs)
        if ratio <= 1 + GAP:
            break
        change = inverse @ pattern
        steps = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        out = int(steps.argmin())
        used = used - steps[out] * change
        used[out] = steps[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[out], cost[out] = pattern, costs[pattern @ lengths]
    return patterns, np.maximum(used, 0)


def plan_sequences(histogram: dict[int, int], size: int = SEQUENCE_TOKENS
                   ) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces by length) with whole numbers of sequences that place
    exactly the pieces of ``histogram``.

    The linear program's numbers are rounded down. The few pieces left over, fewer
    than the patterns hold once, are packed longest first, each into the fullest
    sequence that takes it.
    """
    plan = [({size: 1}, histogram[size])] if histogram.get(size) else []
    lengths = np.array(sorted(n for n, count in histogram.items() if count and n != size), np.int64)
    if not len(lengths):
        return plan
    left = np.array([histogram[int(n)] for n in lengths], np.int64)
    patterns, used = solve_patterns(lengths, left.astype(float), size)
    for pattern, times in zip(patterns, np.floor(used + 1e-6).astype(np.int64)):
        held = pattern > 0
        times = min(int(times), int((left[held] // pattern[held]).min()))
        if times:
            left -= pattern * times
            plan.append(({int(lengths[i]): int(pattern[i]) for i in np.flatnonzero(held)}, times))
    room: list[int] = []
    held_by: list[dict[int, int]] = []
    for length, count in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            free = [(r, i) for i, r in enumerate(room) if r >= length]
            if free:
                at = min(free)[1]
            else:
                at = len(room)
                room.append(size)
                held_by.append({})
            room[at] -= length
            held_by[at][length] = held_by[at].get(length, 0) + 1
    return plan + [(pieces, 1) for pieces in held_by]


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None,
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` for
    every piece of every document.

    A document is its token ids and an end mark, id 0, so NULL and empty texts are
    one token long. Each token lies in one piece, and the pieces of a sequence
    follow each other from offset 0 without gaps. Every row is a document of its
    own, repeated rows too; other columns are not read. The tokenizer file
    defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                                    "byte_bpe_50k.json")
    pieces = kept(cut_documents(documents, tokenizer_file, size))
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, begin, taken = [], 0, dict.fromkeys(histogram, 0)
    for pattern, times in plan_sequences(histogram, size):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            places.append((length, taken[length], taken[length] + copies * times, begin, copies,
                           offset))
            taken[length] += copies * times
            offset += copies * length
        begin += times
    # The patterns are bounded by the number of lengths, whatever the corpus.
    table = documents.sparkSession.createDataFrame(
        places, "length bigint, first bigint, past bigint, begin bigint, copies bigint, at bigint")
    ranked = numbered(pieces, ["length"], ["doc_id", "start", "ids_crc32"], "number")
    nth = F.col("number") - F.col("first")
    return (ranked.join(F.broadcast(table), "length")
            .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("past")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("begin") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
                    (F.col("at") + nth % F.col("copies") * F.col("length")).alias("offset")))
