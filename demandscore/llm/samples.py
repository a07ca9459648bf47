"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from learning, decided by its id alone."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, classes: int, size: int) -> DataFrame:
    """(doc_id, text, label) of at most `size` ids for each label from 0 to classes - 1.

    docs has doc_id and text, labels has doc_id and label. The ids of least hash
    are taken; an id with several labels counts by the highest. The chosen ids,
    classes * size at most, are broadcast, so that no text moves to find them.
    """
    one = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("label").alias("label"))
    chosen = [one.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for k in range(classes)]
    return docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id")
