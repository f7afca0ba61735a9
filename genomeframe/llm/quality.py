"""Score documents for quality with word vectors and a small neural network.

Every word has a fixed random index vector. Its word vector is the sum of the
index vectors of the words beside it, over all documents. A document is the mean
of its word vectors, along with how alike neighbouring words are. A network of
two layers learns from labelled documents, and a temperature fitted on documents
it has not seen turns its output into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genomeframe.llm.textbytes import byte_codes, mix, text_slices, words

DIMENSIONS = 32
# Words share this many vectors by hash, which bounds the table of vectors.
VECTORS = 1 << 14
ROWS_PER_PART = 512
# Groups in which the sums of tasks are added before they meet.
SHARES_OF_TASKS = 256
# Places of an index vector that are not 0.
INDEX_PLACES = 4
# Labelled documents that the network learns from at most.
TRAINING_DOCUMENTS = 20_000
HIDDEN = 24
ACCEPTED = 0.3

_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
_LETTERS = bytes(b for b in range(0x80) if chr(b).isalnum()) + bytes(range(0x80, 0x100))
_SPACES = bytes(range(0x21)) + b"\x7f"
_WORD_CODES = byte_codes(_SPACES + _SYMBOLS)
_SYMBOL_CODES = byte_codes(_SPACES + _LETTERS)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector number and text number of each word and each run of symbols, in order."""
    starts, hashes, text = (np.concatenate(x) for x in zip(
        words(data, offsets, _WORD_CODES), words(data, offsets, _SYMBOL_CODES)))
    order = np.argsort(starts, kind="stable")
    return (hashes[order] % np.uint64(VECTORS)).astype(np.int64), text[order].astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the random index vector of every vector number."""
    random = mix(np.arange(VECTORS * INDEX_PLACES, dtype=np.uint64) + np.uint64(1))
    places = (random % np.uint64(DIMENSIONS)).astype(np.int64).reshape(VECTORS, -1)
    signs = np.where(random >> np.uint64(63), 1.0, -1.0).reshape(VECTORS, -1)
    return places, signs


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The word vectors, from the neighbours of every word of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(VECTORS * DIMENSIONS)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                word, text = tokens(data, offsets)
                same = np.flatnonzero(text[1:] == text[:-1])
                for own, other in ((word[same], word[same + 1]), (word[same + 1], word[same])):
                    for i in range(INDEX_PLACES):
                        total += np.bincount(own * DIMENSIONS + places[other, i], signs[other, i],
                                             minlength=len(total))
        parts = total.astype(np.float32).reshape(-1, ROWS_PER_PART * DIMENSIONS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["part", "sums"])

    def adding(kind: type):
        def add(table: pa.Table) -> pa.Table:
            sums = sum(np.frombuffer(part, kind).astype(float) for part in table["sums"].to_pylist())
            return pa.table({"part": table["part"][:1],
                             "sums": pa.array([sums.tobytes()], pa.binary())})
        return add

    # Tasks' sums are added in two steps, so no group holds a row of every task.
    schema = "part bigint, sums binary"
    rows = (documents.select("text").mapInArrow(count, schema)
            .withColumn("share", F.pmod(F.spark_partition_id(), F.lit(SHARES_OF_TASKS)))
            .groupBy("part", "share").applyInArrow(adding(np.float32), schema)
            .groupBy("part").applyInArrow(adding(np.float64), schema).collect())
    table = np.zeros((VECTORS // ROWS_PER_PART, ROWS_PER_PART * DIMENSIONS))
    for row in rows:
        table[row["part"]] = np.frombuffer(row["sums"], float)
    table = table.reshape(VECTORS, DIMENSIONS)
    length = np.linalg.norm(table, axis=1, keepdims=True)
    table = table / np.maximum(length, 1e-9)
    table -= (table * length).sum(0) / max(length.sum(), 1e-9)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
            ).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each text: its mean word vector, that vector's
    length, how alike neighbouring words are and the logarithm of the word count."""
    result = np.zeros((len(column), DIMENSIONS + 3), np.float32)
    for row, data, offsets in text_slices(column, 1 << 18):
        word, text = tokens(data, offsets)
        if not len(word):
            continue
        count = np.bincount(text, minlength=len(offsets) - 1)
        full = np.flatnonzero(count)
        begin = (np.cumsum(count) - count)[full]
        own = vectors[word]
        mean = np.add.reduceat(own, begin, axis=0) / count[full, None]
        alike = np.zeros(len(word), np.float32)
        alike[1:] = np.einsum("ij,ij->i", own[1:], own[:-1]) * (text[1:] == text[:-1])
        result[row + full] = np.column_stack([
            mean, np.linalg.norm(mean, axis=1), np.add.reduceat(alike, begin) / count[full],
            np.log1p(count[full]) / 10])
    return result


@dataclass
class Network:
    """Two layers on standardised features; ``temperature`` divides the output."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        hidden = np.tanh((features - self.centre) / self.spread @ inner + inner_bias)
        return hidden @ outer + outer_bias[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(features) / self.temperature, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 1500, rate: float = 0.01
        ) -> Network:
    """A network fitted to 0/1 labels; every fifth row only sets the temperature.

    With labels of one kind only, the score is the share of that kind, smoothed.
    """
    random = np.random.default_rng(7)
    aside = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
    centre = features.mean(0) if len(features) else np.zeros(DIMENSIONS + 3)
    spread = features.std(0) + 1e-3 if len(features) else np.ones(DIMENSIONS + 3)
    share = (labels.sum() + 1) / (len(labels) + 2)
    layers = [random.normal(0, 0.3, (len(centre), HIDDEN)), np.zeros(HIDDEN),
              np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
    network = Network(centre, spread, layers)
    if len(set(labels.tolist())) < 2:
        return network
    inputs, wanted = (features[~aside] - centre) / spread, labels[~aside].astype(float)
    moment, square = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(wanted), 256)
        x, y = inputs[rows], wanted[rows]
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-5 * layers[0], back.sum(0), hidden.T @ error + 1e-5 * layers[2],
                  np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            moment[i] = 0.9 * moment[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] -= rate * (moment[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    if aside.any():
        out, truth = network.output(features[aside]), labels[aside]
        choices = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, np.where(truth == 1, -out, out) / t).mean() for t in choices]
        network.temperature = float(choices[int(np.argmin(losses))])
    return network


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents, by a checksum of the id, whose labels
    are kept for testing; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS
          ) -> tuple[np.ndarray, Network]:
    """Word vectors from all documents and a network from ``labels`` (``doc_id,
    quality``) of at most ``limit`` documents that are not held out, taken evenly
    by a hash of their id."""
    vectors = word_vectors(documents)
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
                          & ~is_held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array([row.tobytes() for row in found], pa.binary())],
                names=["doc_id", "quality", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    # The labels are at most ``limit`` rows of two numbers.
    rows = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "quality", "text")
            .mapInArrow(features, f"doc_id {kind}, quality int, features binary").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["quality"]))
    found = np.array([np.frombuffer(row["features"], np.float32) for row in rows], float)
    order = np.random.default_rng(3).permutation(len(rows))
    return vectors, fit(found.reshape(-1, DIMENSIONS + 3)[order],
                        np.array([row["quality"] for row in rows], int)[order])


def score_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the chance that the document would be labelled 1 (good), from
    its text alone; ``predicted`` is 1 from 0.3 on. NULL and empty texts count as
    texts without words. Every row gives one row; labels that are NULL or neither
    0 nor 1 are left out, and other columns are not read. With ``key`` the result's
    ``doc_id`` comes from that column, while labels still go by the documents' own.
    """
    vectors, network = train(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.score(pooled(batch.column("text"), vectors).astype(float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found),
                 pa.array((found >= ACCEPTED).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("doc_id"), "text", is_held_out(F.col("doc_id")).alias("held_out")
                            ).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")
