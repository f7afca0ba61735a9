"""Repeated passages against a count of every passage."""

import hashlib
import random

import pytest

from genomeframe.llm.repeats import PASSAGE, remove_repeats, repeat_digest

random.seed(5)


def prose(length):
    return "".join(random.choice("etaoin shrdlu") for _ in range(length))


SHARED, EDGE = prose(700), prose(PASSAGE)
# Texts made up for the tests: copies, shared passages, periodic and odd texts.
ROWS = [(1, prose(400) + SHARED + prose(300)), (2, SHARED + "é" * 30), (3, prose(50) + SHARED[100:]),
        (4, EDGE), (5, "x" + EDGE + "y"), (6, EDGE[:-1]), (7, None), (8, ""), (9, "ab" * 400),
        (10, prose(5000)), (11, SHARED + "é" * 30), (12, "ü" * 150), (13, "z" + "ü" * 150)]


def expected(rows, first_only):
    data = {i: (text or "").encode() for i, text in rows}
    places = {}
    for i in sorted(data):
        for a in range(len(data[i]) - PASSAGE + 1):
            places.setdefault(data[i][a:a + PASSAGE], []).append((i, a))
    gone = {i: bytearray(len(d)) for i, d in data.items()}
    for found in places.values():
        for i, a in found[1:] if first_only else found if len(found) > 1 else []:
            gone[i][a:a + PASSAGE] = b"\1" * PASSAGE
    return {i: (len(d), sum(gone[i]), len([r for r in bytes(gone[i]).split(b"\0") if r]),
                hashlib.sha256(bytes(b for b, g in zip(d, gone[i]) if not g)).hexdigest())
            for i, d in data.items()}


@pytest.mark.parametrize("first_only", [False, True])
@pytest.mark.parametrize("common", [20_000, 1])
def test_digest_matches_counting_every_passage(spark, first_only, common):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in repeat_digest(docs, first_only, common).collect()}
    assert got == expected(ROWS, first_only)


def test_rows_with_one_id_are_documents_of_their_own(spark):
    rows = [(None, SHARED), (None, SHARED), (3, EDGE), (3, EDGE), (None, prose(400))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted((r.n_bytes, r.n_removed) for r in repeat_digest(docs).collect()) == [
        (200, 200), (200, 200), (400, 0), (700, 700), (700, 700)]
    left = sorted(r.text for r in remove_repeats(docs).collect())
    assert left == sorted(["", "", SHARED, EDGE, rows[4][1]])


def test_texts_are_cut_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in ROWS],
                                 "doc_id bigint, text string, row string, cuts int")
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert rows[1].text == ROWS[0][1] and rows[11].text == "" and rows[7].text is None
    assert rows[2].text == "é" * 30 and rows[2].row == "en"
    assert remove_repeats(docs.limit(0)).collect() == []
