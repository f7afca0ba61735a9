"""Score texts by a language model over classes of words.

Every word belongs to one class. A word's probability is that of its class after the
class of the word before, times the word's share of its class. Classes come from
exchange clustering: starting from classes by frequency, words move to the class
that makes the training texts most likely, until few of them gain.

All words of the training texts are counted. The most frequent ones travel to every
task and are clustered; the others share a class, and a join finds their counts. That
class also stands for words the training texts lack, which get the share that its
words' counts give up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genomeframe.llm.tables import kept
from genomeframe.llm.textbytes import SPACE_CODES, text_slices, words

# Words whose counts travel to every task: a table under 4 MB.
NUMBERED_WORDS = 1 << 17
# Fewer occurrences tell too little of a word's neighbours to choose its class by them.
LEAST_TIMES = 5
CLASSES = 64
MOST_ROUNDS = 20
# Clustering ends when a round gains less than this share of the likelihood.
LEAST_GAIN = 2e-3
END = np.uint64(1)
# Distinct values that a task counts before it passes them on.
COUNTED_TOGETHER = 1 << 21
# Words, and neighbours of these, that a task works on at a time: tables of up to 20 MB.
WORDS_TOGETHER = 256
NEIGHBOURS_TOGETHER = 1 << 19


def tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, texts, word hashes, text numbers of the words).

    Each text is followed by ``END`` as a word of its own; NULL is an empty text.
    """
    for row, data, offsets in text_slices(column):
        texts = len(offsets) - 1
        _, hashes, owner = words(data, offsets, SPACE_CODES)
        ends = np.cumsum(np.bincount(owner, minlength=texts))
        yield row, texts, np.insert(hashes, ends, END), np.insert(owner, ends, np.arange(texts))


def _tally(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct 64-bit values with their counts; a value may come more than once."""
    def batch():
        values, place = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in found]), len(values))
        return values, counts.astype(np.int64)

    found, size = [], 0
    for part in parts:
        found.append(np.unique(part, return_counts=True))
        size += len(found[-1][0])
        if size > COUNTED_TOGETHER:
            found = [batch()]
            size = len(found[0][0])
            if 2 * size > COUNTED_TOGETHER:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0][0].view(np.int64)), pa.array(found[0][1])], names=["key", "times"])
                found, size = [], 0
    if found:
        values, counts = batch()
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                         names=["key", "times"])


def _summed(texts: DataFrame, values) -> DataFrame:
    """``key, times``: how often each value that ``values(hashes)`` gives stands in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _tally(values(hashes) for batch in batches
                          for _, _, hashes, _ in tokens(batch.column("text")))

    return (texts.select("text").mapInArrow(count, "key bigint, times bigint")
            .groupBy("key").agg(F.sum("times").alias("times")))


class Vocabulary:
    """The most frequent words, numbered from 0 by their hashes; all others are ``other``."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        self.other = len(hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.hashes, hashes)
        found = self.hashes[np.minimum(place, self.other - 1)] == hashes if self.other else place < 0
        return np.where(found, place, self.other)


def _plogp(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def _neighbours(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word, others, times``: the words before and after each word, in one row.

    Words after it are numbered on from those before, so no row has more than twice
    as many entries as there are numbered words.
    """
    width = vocabulary.other + 1

    def pairs(hashes: np.ndarray) -> np.ndarray:
        numbers = vocabulary.numbers(np.insert(hashes, 0, END))
        return (numbers[:-1] * width + numbers[1:]).view(np.uint64)

    both = _summed(texts, pairs).select(
        F.floor(F.col("key") / width).cast("int").alias("first"),
        (F.col("key") % width).cast("int").alias("second"), "times")
    sides = F.explode(F.array(
        F.struct(F.col("first").alias("word"), (F.col("second") + width).alias("other")),
        F.struct(F.col("second").alias("word"), F.col("first").alias("other"))))
    return kept(both.select(sides.alias("side"), "times").groupBy(F.col("side.word").alias("word"))
                .agg(F.collect_list(F.struct("side.other", "times")).alias("others")))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of ``_neighbours`` in slices of bounded size, however frequent they are.

    Only a single word may have more neighbours than that.
    """
    for batch in batches:
        ends = batch.column("others").offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            fits = int(np.searchsorted(ends, ends[start] + NEIGHBOURS_TOGETHER, side="right")) - 1
            stop = min(max(fits, start + 1), start + WORDS_TOGETHER, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def _histograms(batch: pa.RecordBatch, classes: np.ndarray, count: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Words of a batch and, for each, how often every class stands before and after it."""
    others = batch.column("others")
    row = np.repeat(np.arange(batch.num_rows), np.diff(others.offsets.to_numpy()))
    other, times = (part.to_numpy() for part in others.flatten().flatten())
    side, other = np.divmod(other, len(classes))
    place = (2 * row + side) * count + classes[other]
    return batch.column("word").to_numpy(), np.bincount(
        place, times, 2 * count * batch.num_rows).reshape(-1, 2, count)


def class_pairs(neighbours: DataFrame, classes: np.ndarray, count: int) -> np.ndarray:
    """How often each class (column) follows each class (row)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in _slices(batches):
            word, near = _histograms(batch, classes, count)
            np.add.at(total, classes[word], near[:, 1])
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total.ravel()[full])],
                                         names=["place", "times"])

    found = neighbours.mapInArrow(add, "place bigint, times double").groupBy("place").agg(
        F.sum("times").alias("times")).toPandas()
    return np.bincount(found["place"].astype(int), found["times"], count * count).reshape(count, count)


def best_classes(batch: pa.RecordBatch, classes: np.ndarray, pairs: np.ndarray, free: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Words of a batch and the class, of the first ``free``, where each adds most to the
    likelihood while all other words stay where they are."""
    word, near = _histograms(batch, classes, len(pairs))
    own = classes[word]
    score = np.zeros((len(word), free))
    for side, table in ((0, pairs), (1, pairs.T)):
        row, beside = np.nonzero(near[:, side])
        times = near[row, side, beside][:, None]
        without = table[beside, :free] - np.where(np.arange(free) == own[row, None], times, 0)
        without = np.maximum(without, 0)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        score[row[starts]] += np.add.reduceat(_plogp(without + times) - _plogp(without), starts)
    size = near[:, 0].sum(1)[:, None]
    total = np.maximum(pairs.sum(0)[:free] - np.where(np.arange(free) == own[:, None], size, 0), 0)
    score -= 2 * (_plogp(total + size) - _plogp(total))
    return word, score.argmax(1)


def cluster(neighbours: DataFrame, vocabulary: Vocabulary, free: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word and how often classes follow each other.

    The ``free`` first classes exchange words. The rare words and the end of a text have
    classes of their own behind those.
    """
    count = free + 2
    classes = np.full(vocabulary.other + 1, free)
    order = np.argsort(-vocabulary.counts, kind="stable")
    classes[order] = np.arange(vocabulary.other) % free
    end, rare = vocabulary.hashes == END, vocabulary.counts < LEAST_TIMES
    classes[:-1][rare], classes[:-1][end] = free, free + 1
    fixed = np.append(end | rare, True)
    best, random = None, np.random.default_rng(1)
    for _ in range(MOST_ROUNDS):
        pairs = class_pairs(neighbours, classes, count)
        likelihood = _plogp(pairs).sum() - 2 * _plogp(pairs.sum(0)).sum()
        done = best is not None and likelihood - best[0] < LEAST_GAIN * abs(likelihood)
        if best is None or likelihood > best[0]:
            best = likelihood, classes, pairs
        if done:
            break

        # Words that would change places with each other must not all move at once.
        moving = ~fixed & (random.random(len(fixed)) < 0.7)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                batch = batch.filter(pa.array(moving[batch.column("word").to_numpy()]))
                word, better = best_classes(batch, classes, pairs, free)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(better)],
                                                 names=["word", "better"])

        moves = neighbours.mapInArrow(choose, "word int, better bigint").toPandas()
        classes = classes.copy()
        classes[moves["word"]] = moves["better"]
    return best[1], best[2]


@dataclass
class ClassModel:
    """Logarithms (base 10) of all probabilities, and what makes up those of other words."""

    vocabulary: Vocabulary
    classes: np.ndarray
    follows: np.ndarray
    emits: np.ndarray
    alone: np.ndarray
    total: int
    distinct: int
    # The rare words' occurrences, what each gives up of its own, what unknown words get.
    rare_total: float
    discount: float
    unknown: float


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words, those above a number of occurrences that so many reach.

    Words are counted by size of their counts first, so that no task and not the driver
    meets more of them.
    """
    size = F.floor(8 * F.log2("times"))
    sizes = sorted(((row[0], row[1]) for row in counts.groupBy(size).count().collect()), reverse=True)
    above = np.cumsum([words for _, words in sizes])
    fits = int(np.searchsorted(above, most, side="right"))
    return counts.where(size >= sizes[fits - 1][0]) if fits else counts.limit(0)


def train(texts: DataFrame, counts: DataFrame, classes: int, numbered: int) -> ClassModel:
    """The model of the training texts, given how often each of their words occurs."""
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("times"), F.lit(0)), F.count("key"), F.count_if(F.col("times") == 1),
        F.count_if(F.col("times") == 2)).first()
    top = _most_frequent(counts, numbered).toPandas()
    vocabulary = Vocabulary(top["key"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64))
    of_word, pairs = cluster(_neighbours(texts, vocabulary), vocabulary, classes)
    sizes, successors = pairs.sum(0), (pairs > 0).sum(1)[:, None] + 1
    share = (sizes + 1) / (sizes.sum() + len(sizes))
    follows = np.log10((pairs + successors * share) / (pairs.sum(1)[:, None] + successors))
    rare = distinct - np.count_nonzero(of_word[:-1] != classes)
    discount = once / (once + 2 * twice) if twice else 0.5
    rare_total = sizes[classes] + 0.5
    emits = np.log10(np.where(of_word[:-1] == classes, (vocabulary.counts - discount) / rare_total,
                              vocabulary.counts / sizes[of_word[:-1]]))
    alone = np.log10((vocabulary.counts + 0.5) / (total + 0.5 * (distinct + 1)))
    return ClassModel(vocabulary, of_word, follows, np.append(emits, 0), np.append(alone, 0), total,
                      distinct, rare_total, discount, discount * rare + 0.5)


def score_texts(documents: DataFrame, held_out: Column, classes: int = CLASSES,
                numbered: int = NUMBERED_WORDS) -> DataFrame:
    """How likely a language model finds every text.

    Words end at white space, A-Z count as a-z, and the end of a text counts as a word;
    NULL and empty texts have just that one. The model learns from all rows for which
    ``held_out`` is not true. The columns are ``doc_id, held_out, n_tokens``, ``n_known``
    (words that the training texts have too), ``train_tokens`` (words there),
    ``base_score`` and ``score``: the logarithm (base 10) of the text's probability by
    word frequency alone and by the model. Each row gives a row, whatever its ``doc_id``;
    columns that ``held_out`` doesn't name are not read. Without training texts all words
    are unknown.
    """
    documents = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = documents.where("NOT held_out")
    counts = kept(_summed(training, lambda hashes: hashes))
    model = train(training, counts, classes, numbered)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other = model.vocabulary.other
        for batch in batches:
            for row, texts, hashes, owner in tokens(batch.column("text")):
                number = model.vocabulary.numbers(hashes)
                kind = model.classes[number]
                before = np.insert(kind[:-1], 0, len(model.follows) - 1)
                rest = np.flatnonzero(number == other)
                rest = rest[np.lexsort((hashes[rest], owner[rest]))]
                fresh = np.flatnonzero((np.diff(owner[rest], prepend=-1) != 0)
                                       | np.insert(hashes[rest][1:] != hashes[rest][:-1], 0, True)
                                       ) if len(rest) else rest
                words_left = pa.StructArray.from_arrays(
                    [pa.array(hashes[rest[fresh]].view(np.int64)),
                     pa.array(np.diff(fresh, append=len(rest)))], names=["key", "n"])
                ends = np.insert(np.cumsum(np.bincount(owner[rest[fresh]], minlength=texts)), 0, 0)
                parts = (np.bincount(owner, minlength=texts),
                         np.bincount(owner[number < other], minlength=texts),
                         np.bincount(owner, model.alone[number], texts),
                         np.bincount(owner, model.follows[before, kind] + model.emits[number], texts))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, texts) for c in ("doc_id", "held_out")),
                     *map(pa.array, parts),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words_left)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rest"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = kept(documents.mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
               "score double, rest array<struct<key: bigint, n: bigint>>")
        .withColumn("row", F.monotonically_increasing_id()))
    times = F.coalesce("times", F.lit(0))
    rest = (scored.select("row", F.inline("rest")).join(counts, "key", "left").groupBy("row").agg(
        F.sum(F.when(times > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * F.log10((times + 0.5) / (model.total + 0.5 * (model.distinct + 1)))).alias("base"),
        F.sum(F.col("n") * F.log10(F.when(times > 0, times - model.discount).otherwise(model.unknown)
                                   / model.rare_total)).alias("own")))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("own", F.lit(0.0))).alias("score"))
