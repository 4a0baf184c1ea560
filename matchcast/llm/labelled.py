"""Labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many documents is held out from every fit.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is only for measuring; null ids always are."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == 0


def training_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(`text`, `y`) of at most `per_class` labelled documents of each class.

    Held-out documents are left out, and so are those without a label of 0 or 1
    or with labels that disagree. The choice goes by a hash of the id.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("_other")).where("y = _other").drop("_other"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("y") == y).orderBy(order).limit(per_class) for y in (0, 1)]
    # At most 2 x per_class short rows, so the texts need no shuffle.
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "y")
