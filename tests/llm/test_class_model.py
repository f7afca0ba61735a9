"""Language-model scores against counts made in plain Python."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from genomeframe.llm.class_model import NEIGHBOURS_TOGETHER, _slices, best_classes, score_texts

SCHEMA = "doc_id bigint, text string, score string"


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def sentences(count, seed):
    """Texts made up for the test: colours stand before animals, both before verbs."""
    rng = random.Random(seed)
    kinds = [["red", "Blue", "green", "grey"], ["cat", "dog", "fox"], ["runs", "sleeps", "eats"]]
    return [" ".join(rng.choice(kind) for _ in range(rng.randint(1, 6)) for kind in kinds)
            for _ in range(count)]


def test_scores(spark):
    texts = [*sentences(120, 1), None, "", " \t", "x" * 9000 + " É once", "red " * 5000, "fox unseen unseen"]
    rows = [(None if i == 7 else i, text, "x") for i, text in enumerate(texts)]
    rows += [(121, "cat", "x"), (500, "only here", "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = score_texts(table, F.col("doc_id") % 5 == 0, classes=3, numbered=8)
    counts = Counter(w for i, text, _ in rows if i is None or i % 5 for w in words_of(text))
    total = sum(counts.values())

    def expected(i, text):
        words = words_of(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        return (i is not None and i % 5 == 0, len(words), sum(counts[w] > 0 for w in words), total,
                round(base, 6))

    got = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in found.collect())
    assert got == Counter((i, *expected(i, text)) for i, text, _ in rows)


def test_classes_beat_word_frequencies(spark):
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(sentences(500, 2))], SCHEMA)
    rows = score_texts(table, F.col("doc_id") % 5 == 0, classes=3).where("held_out").collect()
    gain = [(r.score - r.base_score) / r.n_tokens for r in rows]
    # Knowing the kind of the next word saves log10(3) a word.
    assert len(rows) == 100 and np.mean(gain) > 0.3


def test_probabilities_sum_to_one(spark):
    """All texts of one word and its end, unknown ones as one, after the start of a text."""
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(sentences(60, 3))]
                                  + [(1000, "rare", "x")], SCHEMA)
    single = ["red", "blue", "green", "grey", "cat", "dog", "fox", "runs", "sleeps", "eats", "rare", "new"]
    asked = spark.createDataFrame([(-5 - i, f"{a} {b}", "x") for i, (a, b) in enumerate(
        (a, b) for a in single for b in single)] + [(-1000 - i, a, "x") for i, a in enumerate(single)]
        + [(-2000, "", "x")], SCHEMA)
    # Texts of three words or more make up the rest, so the sum stays just under one.
    rows = score_texts(table.unionAll(asked), F.col("doc_id") < 0, classes=2).where("held_out").collect()
    assert 0 < sum(10 ** r.score for r in rows) < 1


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b", "x"), (2, None, "x")], SCHEMA)
    assert score_texts(table.where("false"), F.lit(True)).count() == 0
    rows = score_texts(table, F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(1, 3, 0, 0), (2, 1, 0, 0)}


def test_memory_of_choosing_classes_is_bounded():
    """Frequent words stand beside all classes, and some have very many neighbours."""
    rng = np.random.default_rng(5)
    classes = np.arange(4000) % 64
    sizes = np.full(3000, 300)
    sizes[[5, 6, 2000]] = NEIGHBOURS_TOGETHER // 2, NEIGHBOURS_TOGETHER + 1, NEIGHBOURS_TOGETHER // 2
    others = pa.ListArray.from_arrays(
        pa.array(np.insert(np.cumsum(sizes), 0, 0), pa.int32()),
        pa.StructArray.from_arrays([pa.array(rng.integers(0, 8000, sizes.sum())),
                                    pa.array(np.ones(sizes.sum(), np.int64))], names=["other", "times"]))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(3000, dtype=np.int32)), others],
                                       names=["word", "others"])
    pairs = rng.integers(1, 10**6, (64, 64)).astype(float)
    tracemalloc.start()
    found = [best_classes(part, classes, pairs, 64) for part in _slices([batch])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    whole = best_classes(batch, classes, pairs, 64)
    assert all(np.array_equal(np.concatenate(part), all_) for part, all_ in zip(zip(*found), whole))
