"""Runs of words against a search through all periods."""

import hashlib
import random

import numpy as np
import pytest

from genomeframe.llm.periodic_runs import collapse_runs, lyndon_lengths, run_digest, word_runs

SCHEMA = "doc_id bigint, text string, runs int"


def slow_runs(words, least=12):
    found, size = [], len(words)
    for period in range(1, size // 2 + 1):
        start = 0
        while start < size - period:
            end = start
            while end < size - period and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(least, 2 * period) and not any(
                    run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def examples(count, seed):
    """Short sequences of few symbols, half of them periodic from some place on."""
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 45))]
        if rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)]
                     for i, w in enumerate(words)]
        yield words


def test_lyndon_words():
    for words in examples(300, 1):
        symbols = np.unique(words, return_inverse=True)[1]
        for i, length in enumerate(lyndon_lengths(symbols)):
            rest = words[i:]
            lyndon = [n for n in range(1, len(rest) + 1)
                      if all(rest[:n] < rest[k:n] for k in range(1, n))]
            assert length == max(lyndon), words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_of_many_texts(least):
    texts = list(examples(800, 2))
    owner, runs = word_runs([[w.encode() for w in words] for words in texts], least)
    for number, words in enumerate(texts):
        assert [tuple(r) for r in runs[owner == number].tolist()] == slow_runs(words, least), words


def test_documents(spark):
    long = [str(i) for i in range(6000)]
    texts = [None, "", " \t\n ", "a " * 11, "a " * 12, "x\u00a0y\tB b " * 7 + "end", " ".join(long * 3),
             " ".join(long), "é " * 40 + "stop " + "u v w " * 9]
    rows = [(None if i == 4 else i // 2, text, i) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[-1:], SCHEMA)
    # A no-break space doesn't end a word.
    found = {(r.doc_id, r.text): [tuple(run) for run in r.runs] for r in collapse_runs(table).collect()}
    assert found == {
        (0, ""): [], (1, ""): [], (1, "a a a a a a a a a a a"): [], (None, "a"): [(0, 12, 1)],
        (2, "x\u00a0y B b end"): [(0, 21, 3)], (3, " ".join(long)): found[3, " ".join(long)],
        (4, "é stop u v w"): [(0, 40, 1), (41, 27, 3)]}
    digests = run_digest(table).collect()
    assert len(digests) == len(rows) + 1
    last = [r for r in digests if r.doc_id == 4][0]
    assert tuple(last)[:6] == (4, 2, 0, 40, 1, 40_000)
    assert last.runs_sha256 == hashlib.sha256(b"0,40,1\n41,27,3\n").hexdigest()
    assert last.collapsed_sha256 == hashlib.sha256("é stop u v w".encode()).hexdigest()
    thrice = [r for r in digests if r.doc_id == 3 and r.n_runs]
    assert [tuple(r)[1:6] for r in thrice] == [(1, 0, 18_000, 6000, 3000)]
    assert run_digest(table.where("false")).count() == 0
