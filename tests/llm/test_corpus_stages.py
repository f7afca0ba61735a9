"""Stages of the corpus preparation on rows that their ids don't tell apart."""

import random

import corpus_pipeline

random.seed(23)
DOCS = "doc_id bigint, text string"


def prose(words):
    return " ".join("".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9)))
                    for _ in range(words))


def kept_texts(stage, spark, docs, folder):
    return sorted(r.text for r in stage(spark, docs, str(folder)).collect())


def test_a_leak_takes_no_other_row_with_its_id(spark, scratch):
    item, clean = prose(60), [prose(60) for _ in range(3)]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, clean[0]), (4, clean[1]), (4, item),
                                  (5, clean[2])], DOCS)
    assert kept_texts(corpus_pipeline.keep_unleaked, spark, docs, scratch) == sorted(clean)


def test_a_bad_text_takes_no_other_row_with_its_id(spark, scratch):
    # Good and bad documents made up for the test.
    good, bad = [prose(60) for _ in range(300)], [prose(60).replace(" ", "*** ") for _ in range(150)]
    spark.createDataFrame([(i, int(i < 300)) for i in range(450)], "doc_id bigint, quality int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    odd = [(None, prose(60)), (None, bad[0]), (7, bad[1])]
    docs = spark.createDataFrame([*enumerate(good + bad), *odd], DOCS)
    left = kept_texts(corpus_pipeline.keep_good, spark, docs, scratch)
    assert odd[0][1] in left and good[7] in left and not set(left) & set(bad[:2])
