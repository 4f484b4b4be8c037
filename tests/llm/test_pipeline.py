"""The corpus pipeline's stages on tables with missing values and repeats."""

from pyspark.sql import functions as F

import corpus_pipeline
from cinestat.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    queries.share_package(spark)
    return spark.createDataFrame([(k, text, None, "web", len(text or "")) for k, text in rows], SCHEMA).repartition(3)


def test_texts_stay_where_no_language_is_known(spark):
    docs = table(spark, [(1, "Ein Text"), (2, "one more"), (3, "日本語"), (4, "12 34"), (5, None), (6, "")])
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {1, 2, 3}


def test_one_row_of_each_class_of_copies_stays(spark):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcd")
    docs = table(spark, [(1, one), (2, one), (2, two), (3, three), (3, three), (None, four), (None, four), (None, one), (7, four)])
    docs = docs.withColumn("_ROW", F.length("text"))  # a column of the table's own stays as it is
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert found.where("_ROW <> length(text)").count() == 0
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, one), (2, two), (3, three), (7, four)]


def test_most_sequences_hold_one_language(spark):
    words = {"de": "und der Hund lief durch den Wald ", "en": "then the dog ran through the woods "}  # made up for the test
    rows = [(k, words["de" if k % 2 else "en"] * (20 + k % 7)) for k in range(400)]
    docs = table(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en")))
    found = corpus_pipeline.pack(spark, corpus_pipeline.keep_languages(spark, docs, ""), "")
    kinds = found.groupBy("sequence_id").agg(F.countDistinct(F.col("doc_id") % 2).alias("languages")).collect()
    assert found.select("doc_id").distinct().count() == 400
    assert len(kinds) > 20 and 4 * sum(r.languages > 1 for r in kinds) <= len(kinds)  # those where two languages meet
