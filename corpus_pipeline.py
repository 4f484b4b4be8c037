"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: toxic texts go, texts
without a letter go, one of each class of near copies stays, credentials are
replaced, and what is left is packed, language by language.  Every stage's
result is written to the session's shared folder and read again, so a lost
executor costs one stage's tasks at most.

A stage's result is computed when it is written, so a stage called by itself
leaves the session handing texts to Python in small batches; ``run`` puts the
setting back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import language, ngram_join, packing, queries, secret_scan, toxicity
from cinestat.session import limit_batches, share_package, small_batches
from cinestat.sources.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    limit_batches(spark)
    network = queries.toxicity_network(docs, queries.table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), network) < 0.5)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a letter, with the language that the text itself
    is in as ``text_lang``, by which they are packed.  A missing ``lang`` is
    filled in with it; it is ``und`` if no document tells of any language."""
    share_package(spark)
    limit_batches(spark)
    found = language.language_of(spark, F.col("text"), queries.language_model(docs))["lang_pred"]
    return (docs.where(F.col("text").rlike(r"\p{L}")).withColumn("text_lang", found)
            .withColumn("lang", F.coalesce("lang", "text_lang")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest id of each class of near duplicates, by
    5-word shingles that agree to 80 percent.

    Rows are told apart by a number of their own, as ids may be missing or
    repeated; a row without an id stays only if its whole class has none.
    """
    share_package(spark)
    limit_batches(spark)
    row = "_row"
    while row in map(str.lower, docs.columns):
        row = f"_{row}"
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    found = ngram_join.near_duplicates(rows, id_col=row).withColumnRenamed("id", row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = found.join(rows.select(row, "doc_id"), row).groupBy("component").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with ``<secret>`` in place of each credential."""
    share_package(spark)
    limit_batches(spark)
    forest = secret_scan.train(secret_scan.reviewed_findings())
    return (docs.withColumn("text", secret_scan.secrets(spark, F.col("text"), forest)["clean"])
            .withColumn("n_chars", F.length("text").cast("long")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 2,048 tokens, one row per piece of a document.

    Documents are laid out by the language of their text first, so that
    sequences hold one language, except the few where two meet.
    """
    share_package(spark)
    limit_batches(spark)
    by_language = docs.repartitionByRange("text_lang", F.xxhash64("text"))
    return packing.pack(by_language.sortWithinPartitions("text_lang"), queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("secrets", replace_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = queries.table(spark, data_dir, "documents")
    with small_batches(spark):
        for name, function in STAGES:
            docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
