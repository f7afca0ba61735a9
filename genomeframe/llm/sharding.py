"""Deal documents into shards of nearly equal bytes, copies of a text together.

Karmarkar-Karp differencing balances the shards. It starts with one partial
partition per group of equal texts and combines, again and again, the two with
the largest spread, the heaviest shard of one with the lightest of the other.
Partial partitions of separate tasks combine in the same way, so each task
deals a bounded cell of groups and only the cells' shard sums meet at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.llm.tables import kept, numbered

SHARDS = 24
GROUPS_PER_CELL = 20_000
MOST_CELLS = 4096
GROUP = ["text_hash", "text_crc32", "size"]


def difference(partitions: np.ndarray) -> np.ndarray:
    """The shard of every part: row i tells where the columns of input row i go.

    ``partitions`` holds one partial partition a row, the sum of each part in
    non-increasing order. Rows of equal spread are taken by row number.
    """
    count, shards = partitions.shape
    if not count:
        return np.zeros((0, shards), np.int16)
    sums = list(partitions)
    heap = [(-int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = sums[left] + sums[right][::-1]
        order = np.argsort(-both, kind="stable")
        sums[left] = sums[right] = None
        sums.append(both[order])
        joined.append((left, right, order))
        heapq.heappush(heap, (-int(sums[-1][0] - sums[-1][-1]), len(sums) - 1))
    shard_of = np.zeros((len(sums), shards), np.int16)
    shard_of[-1] = np.arange(shards)
    for node in range(len(sums) - 1, count - 1, -1):
        left, right, order = joined[node - count]
        shard_of[left][order] = shard_of[node]
        shard_of[right][shards - 1 - order] = shard_of[node]
    return shard_of[:count]


def deal_groups(weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group of the given weights."""
    alone = np.zeros((len(weights), shards), np.int64)
    alone[:, 0] = weights
    return difference(alone)[:, 0]


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every document.

    A document's size is its text's UTF-8 bytes plus 8; a NULL text counts 8 and
    equals other NULL texts. The law is ``bytes``: shard sizes are near equal.
    Equal texts share a shard, unless together they outweigh a fair share of all
    bytes; such a group, of which there are fewer than shards, is cut in pieces.
    ``slot`` numbers a shard's documents from 0. ``grown_shard`` is NULL, as this
    law promises nothing for another number of shards. Other columns are not read.
    """
    text = F.col("text")
    sized = kept(documents.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")))
    total = sized.agg(F.sum("size")).first()[0] or 0
    fair = max(1, total // shards)
    heavy = (sized.groupBy(*GROUP).agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > fair).collect())
    piece = F.lit(0)
    for group in heavy:
        same = (F.col("text_hash") == group.text_hash) & (F.col("size") == group["size"])
        pieces = 8 * -(-group["bytes"] // fair)
        piece = F.when(same, F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(pieces))).otherwise(piece)
    sized = sized.withColumn("piece", piece.cast("int"))

    groups = sized.groupBy(*GROUP, "piece").agg(F.sum("size").alias("bytes"))
    cells = min(MOST_CELLS, max(1, -(-groups.count() // GROUPS_PER_CELL)))
    cell = F.pmod(F.xxhash64(*GROUP, "piece", F.lit(2)), F.lit(cells)).cast("int")

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("bytes", *GROUP, "piece")])
        part = deal_groups(table["bytes"].to_numpy(), shards)
        return table.append_column("part", pa.array(part, pa.int32()))

    dealt = kept(groups.withColumn("cell", cell).groupBy("cell").applyInArrow(
        deal, "text_hash bigint, text_crc32 bigint, size bigint, piece int, bytes bigint, "
              "cell int, part int"))
    shard_of = _combine(dealt.groupBy("cell", "part").agg(F.sum("bytes").alias("bytes")).collect(),
                        cells, shards)
    places = documents.sparkSession.createDataFrame(
        [(c, p, int(shard_of[c, p])) for c in range(cells) for p in range(shards)],
        "cell int, part int, shard int")
    # At most MOST_CELLS x shards rows of three numbers.
    placed = dealt.join(F.broadcast(places), ["cell", "part"]).select(*GROUP, "piece", "shard")
    result = numbered(sized.join(placed, [*GROUP, "piece"]), ["shard"], ["doc_id", "text_hash"],
                      "slot")
    return result.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def _combine(sums: Sequence, cells: int, shards: int) -> np.ndarray:
    """The shard of each part of each cell."""
    table = np.zeros((cells, shards), np.int64)
    for row in sums:
        table[row["cell"], row["part"]] = row["bytes"]
    order = np.argsort(-table, axis=1, kind="stable")
    moved = difference(np.take_along_axis(table, order, 1))
    result = np.zeros_like(moved)
    np.put_along_axis(result, order, moved, 1)
    return result
