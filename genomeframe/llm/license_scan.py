"""Find license notices in documents, whole, cut short or slightly reworded.

A text block holds a notice when it has at least a given share of the distinct
words of one of the templates. Each template's words are ordered from rare to
common by their counts over all documents. A block that shares enough words
must have one of the first few, so only blocks around such a rare word are
compared, and those whose rarest shared word comes too late in the order are
dropped uncompared.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genomeframe.llm.textbytes import ALNUM_CODES, text_slices, word_hash, words

# Phrases that give a label wherever their words stand consecutively.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Opening or core sentence of widespread licenses, by label.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a "
               "copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "dedicated the work to the public domain under CC0 1.0 Universal"),
)
CONTAINMENT = 0.8
# Templates of fewer distinct words differ from each other in one or two, so
# they must be found whole.
SHORT_TEMPLATE = 12


def template_words(text: str) -> list[int]:
    """Hashes of the words of a template or phrase, in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    return [int(h) for h in words(data, np.array([0, len(data)]), ALNUM_CODES)[1]]


def count_words(documents: DataFrame, wanted: list[int]) -> dict[int, int]:
    """How often each wanted word stands in all documents."""
    known = np.sort(np.array(wanted, np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                hashes = words(data, offsets, ALNUM_CODES)[1]
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)],
                                         names=["word", "times"])

    counts = (documents.select("text").mapInArrow(count, "word bigint, times bigint")
              .groupBy("word").agg(F.sum("times").alias("times")).collect())
    times = {row["word"]: row["times"] for row in counts}
    return {int(word): times.get(i, 0) for i, word in enumerate(known)}


class Template:
    """A template's distinct words from rare to common and what a match needs."""

    def __init__(self, label: str, text: str, counts: Mapping[int, int], containment: float):
        found = template_words(text)
        self.label = label
        self.order = sorted(set(found), key=lambda w: (counts[w], w))
        least = containment if len(self.order) >= SHORT_TEMPLATE else 1.0
        self.needed = math.ceil(least * len(self.order) - 1e-9)
        self.prefix = self.order[:len(self.order) - self.needed + 1]
        self.reach = len(found)
        self.sorted = np.sort(np.array(self.order, np.uint64))
        self.pairs = set(zip(found, found[1:]))

    def block(self, hashes: np.ndarray, at: int, first: int, last: int
              ) -> tuple[float, int, int, int] | None:
        """The share of the template's words near the rare word at place ``at`` of
        the words ``first`` to ``last``; None if there are too few.

        With it come the number of breaks, and the first and last place, of the
        stretch that has these words with the fewest breaks. A break is a word that
        doesn't follow the one before as in the template, so where notices adjoin,
        the stretch is not made up of two."""
        low, high = max(first, at - self.reach + 1), min(last, at + self.reach)
        if high - low < self.needed:
            return None
        near = hashes[low:high]
        rank = next(i for i, word in enumerate(self.order) if (near == np.uint64(word)).any())
        if len(self.order) - rank < self.needed:
            return None
        shared = len(np.intersect1d(near, self.sorted))
        if shared < self.needed:
            return None
        seen: dict[int, int] = {}
        own = near.tolist()
        paired = np.cumsum([0, *(pair in self.pairs for pair in zip(own, own[1:]))])
        breaks, begin, end = len(own), 0, 0
        for i in np.flatnonzero(np.isin(near, self.sorted)).tolist():
            seen[own[i]] = i
            if len(seen) == shared:
                start = min(seen.values())
                if i - start - (paired[i] - paired[start]) < breaks:
                    breaks, begin, end = int(i - start - (paired[i] - paired[start])), start, i
        return shared / len(self.order), breaks, int(low + begin), int(low + end)

    def blocks(self, hashes: np.ndarray, places: list[int], first: int, last: int
               ) -> list[tuple[int, int, float]]:
        """First place, last place and share of all blocks around the rare words at
        ``places``. Blocks don't overlap; those with larger shares are taken first."""
        taken: list[tuple[int, int, float]] = []
        waiting: list[tuple[float, int, int, int, int, int, int]] = []

        def look(at: int, low: int, high: int) -> None:
            found = self.block(hashes, at, low, high)
            if found:
                share, breaks, begin, end = found
                heapq.heappush(waiting, (-share, breaks, end, begin, at, low, high))

        for at in places:
            look(at, first, last)
        while waiting:
            share, _, end, begin, at, low, high = heapq.heappop(waiting)
            place = bisect_left(taken, (at + 1,))
            before = taken[place - 1][1] + 1 if place else first
            after = taken[place][0] if place < len(taken) else last
            if at < before:  # within a block
                continue
            if begin < before or end >= after:
                look(at, max(low, before), min(high, after))
                continue
            insort(taken, (begin, end, -share))
            if at < begin:
                look(at, before, begin)
            elif at > end:
                look(at, end + 1, after)
        return taken


def scan_licenses(documents: DataFrame, templates=TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, blocks``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. ``n_base`` counts the places where a phrase of ``phrases`` begins,
    ``first_word`` and ``last_word`` are the smallest and largest of them (NULL
    if none). ``blocks`` lists every text block that holds a template, with its
    first and last word, label and share of the template's words. ``labels`` adds
    the blocks' labels to the phrases' own; ``score`` is the largest share of a
    block, 1 where a phrase stands, else 0. NULL and empty texts have no words. Every row gives one row; other
    columns are not read.
    """
    sequences = [(label, np.array(template_words(text), np.uint64))
                 for label, text in phrases.items()]
    counts = count_words(documents, sorted({w for _, text in templates for w in template_words(text)}))
    known = [Template(label, text, counts, containment) for label, text in templates]
    rare = sorted({(word, i) for i, template in enumerate(known) for word in template.prefix})
    rare_words = np.array(sorted({word for word, _ in rare}), np.uint64)
    of_word = {word: [i for w, i in rare if w == word] for word, _ in rare}

    block_type = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                                     ("label", pa.string()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n_words, n_base = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            first, last = np.full(rows, -1), np.full(rows, -1)
            base: dict[int, set[str]] = {}
            blocks: list[list[dict]] = [[] for _ in range(rows)]
            score = np.zeros(rows)
            for row, data, offsets in text_slices(batch.column("text")):
                _, hashes, text = words(data, offsets, ALNUM_CODES)
                size = np.bincount(text, minlength=len(offsets) - 1)
                begin = np.cumsum(size) - size
                n_words[row:row + len(size)] = size
                for label, phrase in sequences:
                    starts = np.arange(max(0, len(hashes) - len(phrase) + 1))
                    for i, word in enumerate(phrase):
                        starts = starts[hashes[starts + i] == word]
                    starts = starts[text[starts] == text[starts + len(phrase) - 1]]
                    for at in starts:
                        own, place = text[at] + row, at - begin[text[at]]
                        n_base[own] += 1
                        first[own] = place if first[own] < 0 else min(first[own], place)
                        last[own] = max(last[own], place)
                        base.setdefault(own, set()).add(label)
                        score[own] = 1.0
                if not len(hashes) or not len(rare_words):
                    continue
                place = np.minimum(np.searchsorted(rare_words, hashes), len(rare_words) - 1)
                near: dict[tuple[int, int], list[int]] = {}
                for at in np.flatnonzero(rare_words[place] == hashes):
                    for i in of_word[int(hashes[at])]:
                        near.setdefault((int(text[at]), i), []).append(int(at))
                for (doc, i), places in near.items():
                    start = int(begin[doc])
                    for low, high, share in known[i].blocks(hashes, places, start,
                                                            start + int(size[doc])):
                        blocks[doc + row].append({
                            "first_word": low - start, "last_word": high - start,
                            "label": known[i].label, "share": share})
            for own, found in enumerate(blocks):
                found.sort(key=lambda b: (b["first_word"], b["last_word"], b["label"]))
                score[own] = max([score[own], *(b["share"] for b in found)])
            none = first < 0
            joined = [",".join(sorted(base.get(i, ()))) for i in range(rows)]
            union = [",".join(sorted(base.get(i, set()) | {b["label"] for b in blocks[i]})) for i in range(rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_base),
                 pa.array(first, pa.int64(), mask=none), pa.array(last, pa.int64(), mask=none),
                 pa.array(joined, pa.string()), pa.array(union, pa.string()), pa.array(score),
                 pa.array(blocks, block_type)],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                       "labels", "score", "blocks"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double, blocks array<struct<"
              "first_word: bigint, last_word: bigint, label: string, share: double>>")
