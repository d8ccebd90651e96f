"""Mix the sources of a corpus to target weights, block by block.

The words of each source form one long row, cut into blocks of fixed length. A source's target, in
blocks, is its number of slots in the mix. Slot ``n`` of a source holds block ``p(n)``, where ``p`` is
a pseudorandom permutation of the source's blocks, another one for each pass over them; so no block
comes twice before every block has come once. A further permutation deals all slots out to the
output shards: each shard's source counts are a multinomial draw, given that the totals over all
shards meet the targets. Slots and blocks meet in an equi-join on source and block number.

All is DataFrame work on sizes: texts are read once for their word counts, and once more only where
texts are wanted. Only one row per source, and one per few thousand documents, is ever ordered as a
whole. The same rows and seed give the same mix in any order and partitioning.

Defined results: a NULL source is a source of its own, ordered last; NULL, blank and empty texts have
no words and are never taken; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.batches import packed, stored

BLANK = r"\x20\x09-\x0D"
#: Documents whose sizes are summed up in one window.
CHUNK = 5_000


def permuted(index: Column, n: Column, *key: Column, rounds: int = 20) -> Column:
    """``index`` moved by a keyed pseudorandom permutation of 0 to ``n`` - 1 (swap-or-not shuffle).

    In each round a number and its mirror image about a keyed point change places or stay, as a hash
    of the larger of the two decides; so every round, and the whole, maps one to one.
    """
    def one(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *key), n) - x, n)
        return F.when(F.xxhash64(r, F.greatest(x, other), F.lit("swap"), *key) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), one)


def targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """One row per source: its ``size``, its ``target`` and how many sizes lie before it.

    Sources in order weigh 1, 2, 3, 1, 2, ... and share the size of the whole. A target stops at
    ``most`` times the size of its source; the excess goes to the others by weight. With sources
    ordered by how soon they are full, the level at which the rest stand is one running sum.
    """
    by = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = W.orderBy(F.col("source").asc_nulls_last())
    by = by.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("most", F.col("source_size") * most)
    soon = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = soon.rowsBetween(W.unboundedPreceding, -1), soon.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    by = by.withColumn("full", level * F.col("weight") >= F.col("most")).withColumn("level", level)
    # sources fill up one after another; the first that does not sets the level for all that follow
    level = F.coalesce(F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"], F.lit(0.0))
    return by.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def sized(docs: DataFrame) -> DataFrame:
    """Key columns and ``size`` (words) of every document, and ``tie``, a hash of its text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64(text).alias("tie"),
                       F.regexp_count(text, F.lit(f"[^{BLANK}]+")).cast("long").alias("size"))


def _placed(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``start``, the number of words of the source before each document.

    Running sums are taken over chunks of documents and then over the chunks, so that no source is
    summed up in one task.
    """
    chunks = F.lit(sizes.count() // CHUNK + 1)
    sizes = sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "tie"), chunks)).withColumn("from", F.coalesce("source", F.lit("")))
    sizes = sizes.withColumn("none", F.col("source").isNull())
    key, inside = ["from", "none", "chunk"], W.partitionBy("from", "none", "chunk").orderBy("doc_id", "tie", "size")
    ahead = W.partitionBy("from", "none").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    sums = sizes.groupBy(*key).agg(F.sum("size").alias("words"))
    sums = sums.select(*key, F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    within = F.coalesce(F.sum("size").over(inside.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    return sizes.withColumn("within", within).join(sums, key).withColumn("start", F.col("ahead") + F.col("within")).drop("within", "ahead", "chunk")


def slots(goals: DataFrame, *, block: int = 64, per_shard: int = 1024, seed: int = 7) -> DataFrame:
    """Every slot of the mix: its ``shard`` and ``place`` there, and the block of a source it holds."""
    goals = goals.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block))
    goals = goals.withColumn("slots", F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), 3 * F.col("blocks")))
    order = W.orderBy(F.col("source").asc_nulls_last())
    goals = goals.withColumn("ahead", F.sum("slots").over(order) - F.col("slots")).withColumn("all", F.sum("slots").over(W.partitionBy()))
    some = 10_000  # slots are counted out in two steps, so that one large source is made in many tasks
    parts = goals.withColumn("part", F.explode(F.expr(f"sequence(0L, slots div {some})")))
    tasks = int(goals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts.repartition(tasks, "source", "part")
    many = parts.withColumn("n", F.explode(F.expr(f"sequence(part * {some}, part * {some} + {some - 1})"))).where("n < slots")
    name, passed = F.coalesce("source", F.lit("")), F.expr("n div blocks")
    many = many.withColumn("index", permuted(F.col("n") % F.col("blocks"), F.col("blocks"), name, passed, F.lit(seed)))
    dealt = permuted(F.col("ahead") + F.col("n"), F.col("all"), F.lit(seed))
    return many.withColumn("dealt", dealt).select("source", "index", F.expr(f"dealt div {per_shard}").alias("shard"),
                                                  F.expr(f"dealt % {per_shard}").alias("place"))


def _overlaps(placed: DataFrame, goals: DataFrame, block: int, seed: int) -> DataFrame:
    """Every block that a document has words in, with the block's number of slots as ``times``."""
    used = slots(goals, block=block, seed=seed).groupBy("source", "index").agg(F.count("*").alias("times"))
    used = used.select(F.coalesce("source", F.lit("")).alias("from"), F.col("source").isNull().alias("none"), "index", "times")
    cut = placed.where("size > 0").withColumn("index", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
    cut = cut.withColumn("first", F.greatest(F.col("index") * block - F.col("start"), F.lit(0)))
    cut = cut.withColumn("words", F.least((F.col("index") + 1) * block - F.col("start"), "size") - F.col("first"))
    return cut.join(used.hint("merge"), ["from", "none", "index"])  # the few targets grow into many blocks


def taken(docs: DataFrame, *, block: int = 64, seed: int = 7) -> DataFrame:
    """How many words the mix takes of every document, repeats counted, beside size and target."""
    spark = docs.sparkSession
    sizes = stored(spark, sized(docs), "sizes")
    goals = stored(spark, targets(sizes), "targets")
    placed = stored(spark, _placed(sizes), "placed")
    used = _overlaps(placed, goals, block, seed).groupBy("from", "none", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    named = goals.select(F.coalesce("source", F.lit("")).alias("from"), F.col("source").isNull().alias("none"), "source_size", "target")
    # a document's first word has a place of its own; those without words share theirs and take nothing
    found = placed.join(used, ["from", "none", "start"], "left").join(named, ["from", "none"])
    return found.select("doc_id", "size", "source_size", "target",
                        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mixture(docs: DataFrame, *, block: int = 64, seed: int = 7) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a document taken twice comes as two rows.

    Where only some blocks of a document are taken, each run of neighbouring blocks is a row, so that
    no text joins words that stood apart.
    Rows that repeat both id and text count as one document.
    """
    spark = docs.sparkSession
    sizes = stored(spark, sized(docs).dropDuplicates(["doc_id", "tie"]), "sizes")
    goals = stored(spark, targets(sizes), "targets")
    parts = _overlaps(_placed(sizes), goals, block, seed).groupBy("doc_id", "tie", "size").agg(
        F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("parts"))
    parts = parts.select(F.struct("doc_id", "tie").alias("mixed"), "parts", "size")
    texts = packed(docs, key=F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("tie")))
    rows = texts.dropDuplicates(["key"]).join(parts, F.col("key").eqNullSafe(F.col("mixed")))
    rows = rows.withColumn("pass", F.explode(F.expr("sequence(1L, array_max(parts.times))")))
    rows = rows.withColumn("now", F.expr("filter(parts, p -> p.times >= pass)"))
    # blocks that follow one another in the text stay together, others become rows of their own
    starts = "filter(now, (p, i) -> coalesce(get(now, i - 1).first + get(now, i - 1).words < p.first, true))"
    ends = "filter(now, (p, i) -> coalesce(get(now, i + 1).first > p.first + p.words, true))"
    rows = rows.withColumn("runs", F.expr(f"zip_with({starts}, {ends}, (a, b) -> struct(a.first AS first, b.first + b.words - a.first AS words))"))
    words = F.regexp_extract_all("row.text", F.lit(f"([^{BLANK}]+[{BLANK}]*)"), F.lit(1))
    whole = F.expr("runs[0].words = size")
    rows = rows.withColumn("words", F.when(whole, F.array().cast("array<string>")).otherwise(words))
    some = F.transform("runs", lambda r: F.array_join(F.slice("words", (r["first"] + 1).cast("int"), r["words"].cast("int")), ""))
    rows = rows.withColumn("text", F.explode(F.when(whole, F.array("row.text")).otherwise(some)))
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
