"""Mixing sources to target weights, cut at each source's budget of words.

Every document gets a random key from its id. Sorted by that key, a source's
documents are taken until their words reach its budget; a budget above the
source's size takes every document once more first. Running totals come from
two small sorts instead of one long one: a source of n documents is cut by key
ranges into about sqrt(n) buckets of about sqrt(n) documents, and a bucket's
running total starts from the sum of the buckets before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.llm.rows import keyed_rows, row_key
from demandscore.llm.scratch import Scratch, read_table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
KEY_RANGE = 2**31


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """Add to (source, source_size, ...) a number and the words that the mix takes of each source.

    Sources in order, null last, weigh as in `weights`, over and over, and share
    total_share of all words. None gives over max_epochs times its size: what a
    full source leaves is shared by weight among the others. Full ones are those
    of least size by weight, so one running total over the sources finds them.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    fullest_first = W.orderBy(F.col("cap") / F.col("weight"), "number")
    before, every = fullest_first.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("number", F.lit(len(weights))) + 1)
    left = total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = (
        sizes.withColumn("number", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .select("*", level.alias("level"), F.row_number().over(fullest_first).alias("rank"))
    )
    not_full = F.when(F.col("cap") > F.col("weight") * F.col("level"), F.struct("rank", "level"))
    target = F.least("cap", F.coalesce(F.col("weight") * F.min(not_full).over(every)["level"], "cap"))
    return levels.select(*sizes.columns, "number", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each row of docs: doc_id, source, size (words), its
    source's source_size and target (words), copies (times the document is
    taken, whole, at most max_epochs) and taken (copies * size). A source's
    taken words miss its target by half a document at most. Null and empty
    texts have size 0. Keys come from ids and texts alone, so that reruns
    agree; rows equal in both are taken in the order of their number.
    """
    words = F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_column, text_column).alias("key"),
    )
    sized = Scratch(docs.sparkSession).keep(sized)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("buckets"))
    sources = source_targets(sources, weights, total_share, max_epochs)

    low = F.pmod("key", F.lit(KEY_RANGE))
    bucket = F.floor(F.col("low") * F.col("buckets") / KEY_RANGE)
    dealt = sized.withColumnRenamed("source", "own").join(sources, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    dealt = dealt.withColumn("low", low).withColumn("bucket", bucket)
    earlier = W.partitionBy("number").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = dealt.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    starts = starts.select("number", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))

    in_bucket = W.partitionBy("number", "bucket").orderBy("low", "key", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    placed = dealt.withColumn("within", F.coalesce(F.sum("size").over(in_bucket), F.lit(0))).join(starts, ["number", "bucket"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - epochs * F.col("source_size")
    again = F.col("start") + F.col("within") + F.col("size") / 2 <= budget
    copies = F.when(F.col("size") > 0, epochs + again.cast("int")).otherwise(F.least(F.lit(1), F.ceil("target"))).cast("int")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by their sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def repeat_by_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    mix = mix_sources(keyed_rows(docs, "source")).groupBy(F.col("doc_id").alias("mixed_key")).agg(F.max("copies").alias("copies"))
    mix = mix.hint("shuffle_hash")
    times = docs.join(mix, row_key() == mix["mixed_key"])
    row = F.struct(*[docs[c] for c in docs.columns])
    return times.select(F.explode(F.array_repeat(row, mix["copies"])).alias("row")).select("row.*")
