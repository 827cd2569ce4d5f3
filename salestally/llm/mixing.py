"""Mixing sources to target weights with Efraimidis-Spirakis sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestally.llm.tables import WORD, read

#: Source weights in order of the sources' names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words, and how often a document may be taken.
SHARE, MAX_EPOCHS = 1.5, 2
#: Rows that one bucket of sampling keys holds on average.
_BUCKET_ROWS = 20_000


def symbol_quality(text: Column) -> Column:
    """A document's sampling weight, from 1 for plain prose towards 0 the more of its words carry symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#$%&*+/<=>@\\^_`{|}~]+"))
    return F.lit(1.0) / (1 + 4 * symbols / F.greatest(F.lit(1), F.regexp_count(text, F.lit(WORD))))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add the words to take from each source, ``_target``, to ``sizes(_source, _source_size)``.

    Sources sorted by code point, null (an empty ``_source``) last, get
    ``weights`` in turn. Each takes its weight's part of ``share`` times all
    words, but at most ``max_epochs`` times its own; what is over is shared among
    the others by weight. With the sources sorted by how soon they reach that
    limit, one pass of running sums finds which do.
    """
    w = F.array(*[F.lit(float(x)) for x in weights])
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("_source") == "", "_source")) - 1
    rows = sizes.withColumn("w", F.element_at(w, turn % len(weights) + 1))
    rows = rows.withColumn("most", F.col("_source_size") * F.lit(float(max_epochs)))
    soonest = Window.orderBy(F.col("most") / F.col("w"), "_source").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "*",
        (F.sum("_source_size").over(every) * share).alias("all"),
        (F.sum("most").over(soonest) - F.col("most")).alias("before"),
        F.sum("w").over(soonest.rowsBetween(0, Window.unboundedFollowing)).alias("w_left"),
    )
    rows = rows.withColumn("full", (F.col("all") - F.col("before")) * F.col("w") >= F.col("most") * F.col("w_left"))
    rest = F.col("all") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0.0))
    part = rest * F.col("w") / F.sum(F.when(~F.col("full"), F.col("w"))).over(every)
    return rows.select("_source", "_source_size", F.when(F.col("full"), F.col("most")).otherwise(F.least("most", part)).alias("_target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``_size, _source_size, _target`` and ``_copies``, how often the mix takes each document.

    A source first gives all its documents as often as its target holds them
    completely. The rest of the target goes to the first documents in order of
    an exponential key, ``-ln(u) / quality``, with ``u`` hashed from the doc_id:
    a weighted sample without replacement, the same in every run. The last
    document is taken if more than half of it fits, so a source misses its
    target by half a document at most.

    Keys are bucketed; running sums over the buckets find where a source's
    target ends, and only that one bucket is sorted. A source of any size is
    never sorted or gathered as a whole, and texts are never shuffled.

    Null and empty texts have size 0. A null source is a source of its own.
    Rows that repeat a doc_id share a key and are taken alike. An empty table
    stays empty. Names that start with an underscore are reserved.
    """
    u = (F.xxhash64(F.col("doc_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    sized = docs.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
            "_size": F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long"),
            "_key": -F.log(u) / F.coalesce(symbol_quality(F.col("text")), F.lit(1.0)),
        }
    )
    keys = sized.select("_source", "_size", "_key").checkpoint()
    targets = source_targets(keys.groupBy("_source").agg(F.sum("_size").alias("_source_size")), weights, share, max_epochs)
    epochs = F.when(F.col("_source_size") > 0, F.floor(F.col("_target") / F.col("_source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("_target") - F.col("epochs") * F.col("_source_size")).checkpoint()

    buckets = 16 + keys.count() // _BUCKET_ROWS
    bucket = F.floor((1 - F.exp(-F.col("_key"))) * buckets)
    sums = keys.groupBy("_source", bucket.alias("end")).agg(F.sum("_size").alias("n"))
    sums = sums.withColumn("upto", F.sum("n").over(Window.partitionBy("_source").orderBy("end")))
    ends = sums.join(targets.select("_source", "rest"), "_source").where("upto > rest")
    ends = ends.groupBy("_source", "rest").agg(F.min("end").alias("end"), F.min(F.col("upto") - F.col("n")).alias("before"))
    last = keys.withColumn("end", bucket).join(ends, ["_source", "end"])
    upto = F.col("before") + F.sum("_size").over(Window.partitionBy("_source").orderBy("_key"))
    last = last.withColumn("fits", upto - F.col("_size") / 2 <= F.col("rest")).where("fits").groupBy("_source").agg(F.max("_key").alias("last_key"))
    cuts = targets.join(ends.select("_source", "end"), "_source", "left").join(last, "_source", "left").checkpoint()

    cuts = cuts.withColumnsRenamed({c: f"_{c}" for c in ("epochs", "rest", "end", "last_key")})
    taken = (F.col("_rest") > 0) & (F.col("_end").isNull() | (bucket < F.col("_end")) | F.coalesce(F.col("_key") <= F.col("_last_key"), F.lit(False)))
    copies = (F.col("_epochs") + taken.cast("int")).cast("int").alias("_copies")
    return sized.join(cuts, "_source").select(*docs.columns, "_size", "_source_size", "_target", copies)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document of the ``documents`` table, repeats counted."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
        "source",
        F.col("_copies").alias("copies"),
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix; one taken twice comes as two rows."""
    mixed = mix_sources(docs).where("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
