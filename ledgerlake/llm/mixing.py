r"""Mixing document sources to target weights by entropy balancing.

Each source is to give a set number of words. Among all ways to repeat or drop documents that do so and keep the source's
share of short and long texts, the one that departs least from taking every document once (in relative entropy) takes a
document ``exp(tilt * size)`` times, up to ``max_copies``. Every source and length class has its own tilt, the root of a
convex dual problem. Newton steps find all of them at once, from the words that each source has in texts of each size.

Rates become whole copies chunk by chunk: from the longest text to the shortest, each takes over what rounding left of the
one before. So a source misses its target by less than its shorter texts hold, and equal input gives equal output.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_DOCS = 1000
PRECISION, MAX_STEPS = 1e-6, 60


def source_key() -> Column:
    """The source as a text that is never null, so that a null source can be joined like any other."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def with_targets(sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: the words that each gives to a mix of all words.

    Words are shared by weight. A source stops at ``max_copies`` times its size, and what it leaves is shared again among the
    others. A source with a null or zero weight gives nothing.
    """
    weight, most = F.coalesce("weight", F.lit(0)).cast("double"), F.col("source_size") * max_copies
    level, full = 0.0, -1
    while True:  # each pass fills a further source or is the last
        is_full = weight * level >= most
        now = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(is_full, most).otherwise(0)).alias("given"),
                          F.sum(F.when(~is_full, weight)).alias("sharing"), F.count_if(is_full).alias("full")).first()
        if now.full == full or not now.sharing:
            return sources.withColumn("target", F.least(weight * level, most.cast("double")))
        level, full = (now.words - now.given) / now.sharing, now.full


def tilts(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """(key, length_class, tilt) from ``sizes`` (key, length_class, relative_size, rate, words).

    ``rate`` is the share of its words that a source gives, ``relative_size`` a text's size within its class, from 1 to 2.
    """
    log_rate, size = F.log(F.first("rate")), F.col("relative_size")
    found = sizes.groupBy("key", "length_class").agg(
        (F.first("rate") * F.sum("words")).alias("goal"), F.least(log_rate, log_rate / 2).alias("low"), F.greatest(log_rate, log_rate / 2).alias("high"))
    found = found.withColumn("tilt", F.col("high"))
    for _ in range(MAX_STEPS):
        copies = F.exp(F.col("tilt") * size)
        at = sizes.join(found, ["key", "length_class"]).groupBy("key", "length_class", "goal", "low", "high", "tilt").agg(
            (F.sum(F.col("words") * F.least(copies, F.lit(float(max_copies)))) - F.col("goal")).alias("over"),
            F.sum(F.when(copies < max_copies, F.col("words") * copies * size).otherwise(0.0)).alias("slope"))
        at = at.withColumn("low", F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))).withColumn(
            "high", F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.try_divide("over", "slope")
        # a step that leaves the known bounds goes half way between them instead
        step = F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        missed = F.abs("over") > PRECISION * F.col("goal")
        at = stored(at.select("key", "length_class", "goal", "low", "high", F.when(missed, step).otherwise(F.col("tilt")).alias("tilt"),
                              missed.alias("missed")), "tilts")
        found = at.drop("missed")
        if at.where("missed").isEmpty():
            break
    return found.select("key", "length_class", "tilt")


def whole_copies(docs: DataFrame, max_copies: int = 3) -> DataFrame:
    """``docs`` (key, chunk, doc_id, size, rate) as (doc_id, size, key, copies), each chunk's words near those its rates ask for."""
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("less"), F.xxhash64("doc_id").alias("place"), "doc_id", "rate")))

    def take(done: Column, doc: Column) -> Column:
        size = -doc["less"]
        wanted = doc["rate"] * size + done["left"]
        copies = F.when(size > 0, F.least(F.lit(max_copies), F.greatest(F.lit(0), F.round(wanted / size).cast("int")))).otherwise(0)
        return F.struct((wanted - copies * size).alias("left"), F.concat(done["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<int>").alias("copies"))
    chunks = docs.groupBy("key", "chunk").agg(in_order.alias("docs"))
    copies = F.aggregate("docs", start, take, lambda done: done["copies"])
    return chunks.select("key", F.explode(F.arrays_zip("docs", copies.alias("copies"))).alias("d")).select(
        "d.docs.doc_id", (-F.col("d.docs.less")).alias("size"), "key", "d.copies")


def mix_sources(docs: DataFrame, weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) per document; ``weights`` has (source, weight).

    ``size`` counts words, ``taken`` is ``copies`` times as many. A null source is a source like any other. Texts without words,
    null ones too, are taken zero times. ``doc_id`` should be unique; no documents give no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", source_key(), words.alias("size")), "sizes")
    sources = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weighted = stored(sources.join(weights.select(source_key(), "weight"), "key", "left"), "sources")
    targets = with_targets(weighted, max_copies).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    length_class = (F.char_length(F.bin("size")) - 1).alias("length_class")
    relative_size = (F.col("size") / F.pow(F.lit(2.0), length_class)).alias("relative_size")
    sizes = sized.where("size > 0").groupBy("key", "size").agg((F.count("*") * F.col("size")).alias("words"))
    sizes = stored(sizes.join(targets.where("rate > 0").select("key", "rate"), "key").select("key", length_class, relative_size, "rate", "words"), "sizes")
    tilted = sized.select("doc_id", "key", "size", length_class, relative_size).join(tilts(sizes, max_copies), ["key", "length_class"], "left")
    copies = F.least(F.exp(F.col("tilt") * F.col("relative_size")), F.lit(float(max_copies)))
    rate = F.when(F.col("tilt").isNotNull(), copies).otherwise(0.0)
    chunk = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / CHUNK_DOCS))
    rated = tilted.join(targets.select("key", "n_docs"), "key").select("key", chunk.alias("chunk"), "doc_id", "size", rate.alias("rate"))
    return whole_copies(rated, max_copies).join(targets.select("key", "source", "source_size", "target"), "key").select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
