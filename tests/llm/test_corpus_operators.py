"""Scans, searches, sharding and packing on small tables with odd rows."""

import os
import random
import zlib

import numpy as np

from genomeframe.llm import (decontaminate, license_scan, main_text, packing, quality, sharding,
                             top_k, url_filter)

random.seed(11)
DOCS = "doc_id bigint, text string"


def prose(words):
    return " ".join("".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9)))
                    for _ in range(words))


def test_urls_follow_the_longest_rule(spark):
    urls = ["https://A.example.org/es/1?x", "http://x.ORG/a", "x.org/a", None, "http://b.com/fr/9#t",
            "http://example.org/en/12", "http://xorg/fr/", "ftp://free-bets-casino.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.org/es/", "org/", None, None, "com/fr/",
                                      "example.org/en/1", None, None]
    assert [r.verdict for r in rows][:6] == ["block", "allow", "allow", "allow", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[2].host) == ("a.example.org", "/es/1", "")
    assert rows[7].verdict == "block"


def test_main_text_leaves_out_everything_around_the_article():
    # A page made up for the test.
    page = """<html><head><title>T</title><script>a="</p>"</script></head><body><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; more</h1><p>First, long
    paragraph <b>with bold<p>Second.<form>Name</form><div id="comments"><p>Nice, very nice, really</p>
    </div></article><aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(page) == "Head & more\nFirst, long paragraph with bold\nSecond."
    assert main_text.main_text(None) == main_text.main_text("<nav>a</nav>") == ""


def test_main_text_leaves_out_lists_of_links_beside_the_article():
    # Pages made up for the test.
    links = "".join(f"<li><a href='/{i}'>Another story</a></li>" for i in range(9))
    article = "".join(f"<p>Part {i}, which goes on, as it must, for a while.</p>" for i in range(5))
    text = "\n".join(f"Part {i}, which goes on, as it must, for a while." for i in range(5))
    page = f"<body><main><div><ul>{links}</ul></div><article>{article}</article></main></body>"
    assert main_text.main_text(page) == text
    deep = "<div>" * 30_000 + article + "</b></section>" * 30_000
    assert main_text.main_text(deep) == text


def test_pages_keep_their_rows_and_other_columns_do_no_harm(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    rows = [(1, "u", "<p>a &lt; b", "x", "y"), (1, "u", "<p>a &lt; b", "x", "y"), (None, None, None, None, None)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 'u', 'a < b', 5)"] * 2 + ["(None, None, '', 0)"]
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_search_matches_all_products(spark):
    random_ = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random_.normal(size=8)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(20)]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(3)
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v in rows}
    want = {(q, rank, i, int(whole[q] @ whole[i])) for q in range(0, 420, 50) for rank, i in enumerate(
        sorted((i for i in whole if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:5], 1)}
    assert {tuple(r) for r in top_k.search(vectors, vectors.where("vec_id % 50 = 0")).collect()} == want


def test_repeated_queries_keep_all_their_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    asked = vectors.where("vec_id = 1")
    got = top_k.search(vectors, asked.unionAll(asked).unionAll(asked)).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 8), (2, 7), (3, 6), (4, 5), (5, 4)]


def test_licenses_by_phrase_and_template(spark):
    texts = ["The MIT License. mit license", "Licensed under CC BY-NC 4.0.", None, "", prose(50),
             prose(9) + " permission hereby granted, free of charge, to any person obtaining a copy of "
             "the software and associated documentation files " + prose(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = license_scan.scan_licenses(docs).orderBy("doc_id").collect()
    assert tuple(rows[0])[:8] == (0, 5, 2, 1, 3, "mit", "mit", 1.0)
    assert [r.labels for r in rows[1:]] == ["cc-by-nc", "", "", "", "mit"]
    assert rows[2].n_words == 0 and rows[5].base_labels == "" and 0.8 <= rows[5].score < 1


def test_every_license_block_is_found(spark):
    notice = dict(license_scan.TEMPLATES[6:7])["bsd"]
    reworded = notice.replace("binary", "compiled").replace("permitted", "fine")
    text = " ".join([prose(30), reworded, prose(40), notice, notice, prose(5)])
    length = len(notice.split())
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], DOCS)).first()
    assert row.labels == "bsd" and row.score == 1.0
    assert [(b.label, b.first_word, b.last_word) for b in row.blocks] == [
        ("bsd", start, start + length - 1) for start in (30, 70 + length, 70 + 2 * length)]
    assert 0.8 <= row.blocks[0].share < 1 and [b.share for b in row.blocks[1:]] == [1.0, 1.0]


def test_leaks_survive_light_edits_and_spare_clean_texts(spark):
    item = prose(40)
    edited = item[:60] + "X" + item[61:]
    texts = [prose(80) + item.upper() + prose(9), edited, prose(300), None, "", item[:300]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    rows = decontaminate.find_leaks(docs, items).collect()
    assert {r.doc_id for r in rows} == {0, 1, 5} and {r.item_id for r in rows} == {7}


def test_leaks_from_inside_an_item_are_found_wherever_they_are_edited(spark):
    item = "".join(random.choices("abcdefghijklmnop", k=400))
    texts = []
    for places in [(7,), (8,), (10,), (11,), (12,), (70,), (11, 23, 35, 75), (5, 17, 29, 41, 74)]:
        passage = list(item[150:230])
        for place in places:
            passage[place] = "z"
        texts.append(prose(40) + " " + "".join(passage) + " " + prose(40))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r.doc_id: r.edits for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 4, 7: 5}


def test_repetitive_texts_are_searched_once(spark):
    # Texts made up for the test: one character, a short period, and an item in each.
    item = prose(40)
    texts = ["0" * 1_000_000, "ab" * 200_000 + item + "ab" * 200_000, "0" * 70, "c" * 5000,
             (prose(30) + item[:150]) * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    items = spark.createDataFrame([(1, "0" * 50_000), (2, item), (3, "ba" * 900), (4, "x" + "0" * 85 + "y")],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(0, 1): 0, (0, 4): 0, (1, 2): 0, (1, 3): 0, (4, 2): 0}


def test_leaks_of_repeated_stretches_equal_a_full_search():
    # Texts of few letters repeat much; every passage is compared with every stretch.
    draw = random.Random(5)
    for _ in range(12):
        part = "".join(draw.choices("ab", k=draw.randint(3, 120)))
        item = (part * 90)[:draw.randint(81, 260)] + "".join(draw.choices("abc", k=30))
        at = draw.randint(0, len(item) - 80)
        passage = list(item[at:at + 80])
        passage[draw.randint(0, 79)] = "z"
        text = "".join(draw.choices("de", k=50)) + (part * 99)[:150] + "".join(passage) * 3
        edits = min(sum(a != b for a, b in zip(item[i:i + 80], text[j:j + 80]))
                    for i in range(len(item) - 79) for j in range(len(text) - 79))
        data = np.frombuffer(text.encode(), np.uint8)
        found = decontaminate.ItemIndex([(1, item)]).find(data, np.array([0, len(data)]))
        assert found[0, 0] <= edits <= 1


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, prose(random.randint(0, 60))) for i in range(600)]
    rows += [(1000 + i, "same text " * 20) for i in range(300)] + [(2000 + i, rows[i][1])
                                                                  for i in range(50)] + [(3000, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    shard = dict(zip(got.doc_id, got.shard))
    assert all(shard[i] == shard[2000 + i] for i in range(50))
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_pieces_hold_every_token_once_with_little_padding(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [prose(random.randint(1, 900)) for _ in range(60)] + [
        None, "", "a b  İ 漢字 <|endoftext|> it's  \n\n x ", "é" * 3000]
    got = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)).toPandas()
    for i, pieces in got.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        for row in pieces.itertuples():
            assert zlib.crc32(ids[row.start:row.start + row.length].tobytes()) == row.ids_crc32
    ends = got.assign(end=got.offset + got.length).sort_values(["sequence_id", "offset"])
    assert (ends.offset == ends.groupby("sequence_id").end.shift(fill_value=0)).all()
    full = ends.groupby("sequence_id").end.max()
    assert full.max() <= 1024 and 1024 * len(full) < 1.05 * full.sum()


def test_quality_is_learnt_from_text_alone(spark):
    good = [(i, prose(60)) for i in range(300)]
    bad = [(300 + i, prose(60).replace(" ", "*** ")) for i in range(150)]
    docs = spark.createDataFrame(good + bad + [(900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(450)] + [(None, 1), (5, None)],
                                   "doc_id bigint, quality int")
    rows = quality.score_quality(docs, labels).collect()
    tested = [r for r in rows if r.held_out and r.doc_id < 900]
    assert len(rows) == 452 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
                                    for r in rows)
    assert sum(r.predicted == (r.doc_id < 300) for r in tested) >= 0.95 * len(tested)
