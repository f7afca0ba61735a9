"""The similarity join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from genomeframe.llm.near_duplicates import (_tiles, find_groups, keep_one_of_each, signature,
                                             tied_sets)
from genomeframe.operators.components import components

random.seed(3)
WORDS = ["".join(random.choices("abcdefgh", k=4)) for _ in range(400)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return words


BASES = [random.choices(WORDS, k=n) for n in (4, 9, 30, 120, 400)]
# Texts made up for the tests: near copies at all distances, short and odd texts.
ROWS = [(i, " ".join(edited(base, edits)))
        for i, (base, edits) in enumerate((b, e) for b in BASES for e in (0, 0, 1, 1, 2, 4, 9, 20))]
ROWS += [(100, None), (101, ""), (102, " \n"), (103, "One two"), (104, "one TWO"), (105, "one")]


def expected(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = ({tuple(words[j:j + n]) for j in range(len(words) - n + 1)}
                   or ({tuple(words)} if words else set()))
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, percent, chunk", [(3, 90, 10**6), (5, 80, 60)])
def test_groups_match_all_pairs(spark, n, percent, chunk):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in find_groups(docs, n, percent, chunk).collect()}
    assert got == expected(ROWS, n, percent)


def test_a_common_passage_ties_no_sets(spark):
    # Texts made up for the test: a passage that all share, then words of their own.
    passage = " ".join(f"common{i}" for i in range(30))
    texts = [(f"{passage} " + " ".join(f"own{n}x{i}" for i in range(114)),) for n in range(50)]
    docs = spark.createDataFrame(texts + [(texts[0][0] + " more",)], "text string")
    assert _tiles(docs, 5, 80).count() == 2


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [(None, "a b c", 7), (2, "A b c", 6), (1, "a b c", 5), (1, "a b c", 5), (3, None, 8),
         (None, "x y z", 9), (None, "x y z", 9), (4, "x q", 10), (4, "x q", 10)],
        "doc_id bigint, text string, root int")
    assert sorted(r.root for r in keep_one_of_each(docs).collect()) == [5, 8, 9, 10]


def test_components_of_a_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    rows = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {r.node: r.root for r in rows}
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in (100, 101, 102)}) == 1
    assert roots[0] != roots[100]


def test_bitmaps_tie_all_linked_sets():
    """Sets of very different sizes, so that bitmaps of several widths meet."""
    rng = np.random.default_rng(6)
    sets = []
    for size in (1, 3, 40, 900, 1030, 1100, 5000):
        own = rng.integers(0, 2**63, size, dtype=np.uint64)
        sets += [own, own[:max(1, int(size * 0.9))], rng.integers(0, 2**63, size, dtype=np.uint64)]
    ids = np.arange(len(sets))
    ties = tied_sets(ids, [signature(s) for s in sets], 80)
    assert {(a, b) for a, b in map(sorted, ties)} >= {(i, i + 1) for i in range(6, len(sets), 3)}
    assert len(ties) < len(sets) / 2
