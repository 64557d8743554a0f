"""Quality selection against labels, and neighbour search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.quality import good_documents, quality_selection


def test_selection_agrees_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 0")
    found = quality_selection(spark, folder).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    shares = {r.quality: r.share for r in found.collect()}
    assert shares[1] > 0.9 and shares[0] < 0.2


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "some words", None)], "doc_id bigint, text string, key string")
    assert good_documents(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 3


def test_neighbours_match_all_inner_products(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(size=(1500, 16))
    table[700:900] = table[0]
    rows = [(i, row.tolist()) for i, row in enumerate(table)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).toPandas()
    hits = 0
    for i in range(0, 1500, 20):
        scores = table @ table[i]
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(found.vec_id[found.query_id == i]))
    assert hits >= 0.9 * len(found) and len(found) == 75 * 20
    assert (found.query_id != found.vec_id).all()
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_a_few_toxic_words_reject_a_long_text(spark):
    picked = np.random.default_rng(1).integers(40, size=(200, 200))
    texts = [" ".join(f"word{k}" for k in row) for row in picked]  # made up, like the insult below
    rows = [(i, text + " Blorf, blorf!" * (i % 5 == 0)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id bigint, quality int, toxic int")
    kept = [row.doc_id for row in good_documents(docs, labels).filter("doc_id >= 100").collect()]
    assert sum(i % 5 == 0 for i in kept) <= 2 and sum(i % 5 > 0 for i in kept) >= 75


def test_frequent_text_of_an_unlabelled_kind_is_rejected(spark):
    picked = np.random.default_rng(2).integers(40, size=(300, 50))
    rows = [(i, " ".join(f"{'junk' if i >= 200 else 'word'}{k}" for k in row)) for i, row in enumerate(picked)]  # made up
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id bigint, quality int, toxic int")
    kept = [row.doc_id for row in good_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), labels).collect()]
    assert sum(i >= 200 for i in kept) <= 5 and sum(i < 200 for i in kept) >= 180
