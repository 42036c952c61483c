"""Mix sources to target weights by Poisson replication.

Each source has a target share of the output. The mean repetition rate of its
documents is that share of the output size over the source's own size. Every
document draws its number of copies from the Poisson distribution with this
mean, by inverting the distribution at a number hashed from the document and a
seed: the draw needs no coordination and a rerun repeats it. Copies are then
spread over all partitions and ordered by another hash, which shuffles the
whole corpus.

Sizes are counted in characters of text. A null source is a source of its own.
Sources without text keep their rows out of the mix, as do sources whose
weight is missing, zero or negative. Repeated rows draw the same count. An empty
table gives an empty mix. Texts are only measured and hashed, however long they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.quality import log_factorial
from starflow.llm.storage import packed, stored

BROADCAST_SOURCES = 50_000


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, size): characters of text per source."""
    return docs.groupBy("source").agg(F.sum(F.length("text")).alias("size"))


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """Weights between the natural mix (power 1) and equal shares (power 0)."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, output_share: float = 1.0) -> DataFrame:
    """(source, rate, least, steps): mean copies per document, and the distribution function at least, least + 1, ..."""
    wanted = weights.where("weight > 0").select(F.col("source").alias("_source"), "weight")
    both = sizes.where("size > 0").join(wanted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    totals = both.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rates = both.crossJoin(F.broadcast(totals)).select(
        "source", (output_share * F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")).alias("rate"))
    # Beyond twelve standard deviations and twenty copies to either side the chance is below 1e-16.
    reach = 12 * F.sqrt("rate") + 20
    rates = rates.withColumn("least", F.greatest(F.lit(0), F.floor(F.col("rate") - reach)).cast("int"))
    last, least = F.ceil(F.col("rate") + reach).cast("int"), F.col("least")
    first = F.exp(least * F.log("rate") - F.col("rate") - log_factorial(least))
    term = lambda s, k: F.when(k == least, first).otherwise(s["term"] * F.col("rate") / k)
    steps = F.aggregate(
        F.sequence(least, last),
        F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps")),
        lambda s, k: F.struct(term(s, k).alias("term"), (s["sum"] + term(s, k)).alias("sum"),
                              F.concat(s["steps"], F.array(s["sum"] + term(s, k))).alias("steps")))
    return rates.withColumn("steps", steps["steps"])


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Copies of the rows of ``docs`` in random order, with ``copy`` counted from 1.

    Rows that have a column ``copy`` of their own keep it, and the count is left out.
    """
    rates = stored(rates.withColumnRenamed("source", "_source"), "rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    counted = (packed(docs, "doc_id", "text", "source").join(rates, F.col("source").eqNullSafe(F.col("_source")))
               .withColumn("copies", F.col("least") + F.size(F.filter("steps", lambda p: p <= drawn))).where("copies > 0"))
    copies = counted.select("row", "doc_id", "text", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy")
    return (copies.select("row", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place")
            .select("row.*", *[] if "copy" in docs.columns else ["copy"]))


def mix(docs: DataFrame, power: float = 0.5, seed: int = 0) -> DataFrame:
    """Mix to tempered source weights; the output has about the size of the input."""
    sizes = stored(source_sizes(docs), "sizes")
    return replicate(docs, repetition_rates(sizes, tempered_weights(sizes, power)), seed)


def mixed_documents(spark, tables: str) -> DataFrame:
    """All documents mixed, each copy a row of its own."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
