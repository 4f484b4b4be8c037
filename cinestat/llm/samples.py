"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def labelled_texts(docs: DataFrame, per_label: int, *, labels: DataFrame | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "label", longest: int = 20_000) -> list[tuple[str, object]]:
    """At most ``per_label`` whole texts of each label, as (text, label), none
    of more than ``longest`` characters.

    Labels are a column of ``docs`` or, with ``labels``, of another table with
    the same ids.  The rows are those whose ids hash lowest, so the sample
    does not depend on how the tables are stored.  They are chosen by id and
    label alone, in two steps that keep a label from filling one task; of the
    texts only those chosen are moved.  Rows without text or label are never
    drawn.
    """
    texts = docs.where(F.length(text_col) <= longest)
    known = (texts.join(labels.select(id_col, label_col), id_col) if labels is not None else texts).select(id_col, label_col)
    mark = F.xxhash64(id_col)
    chosen = known.where(F.col(label_col).isNotNull()).distinct().withColumn("_salt", F.pmod(mark, F.lit(SALTS)))
    for keys in ([label_col, "_salt"], [label_col]):
        best = Window.partitionBy(*keys).orderBy(mark, id_col)
        chosen = chosen.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= per_label)
    chosen = F.broadcast(chosen.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")))  # per_label rows a label
    same = F.col(id_col) == F.col("_id")
    if labels is None:
        same &= F.col(label_col) == F.col("_label")
    drawn = texts.select(id_col, text_col, *([label_col] if labels is None else [])).join(chosen, same).select("_id", text_col, "_label")
    found = sorted(drawn.collect(), key=lambda r: (str(r[2]), r[0], r[1]))
    return [(r[1], r[2]) for r in found]
