"""Mixing sources to target weights, by blocks of words and DataFrame functions alone.

Each source's documents, in a pseudorandom order, are one stream of words, cut into blocks of
fixed length. The output is a number of shards. For each, a multinomial draw says how many
blocks come from each source. A source's blocks are taken in the order of pseudorandom
permutations, a new one each time all have been used, and joined by their index.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
_ROUNDS = 12


class Mix(NamedTuple):
    """``documents``: a row for each input row: doc_id, source, digest (of the text), size (in words),
    source_size, target (of its source) and taken (words that the mix takes, repeats counted).
    ``passages``: what the mix takes: shard, slot, doc_id, source, digest, turn (which tells repeated
    rows apart), copy (0 the first time through the source, then 1, ...), first_word and n_words."""

    documents: DataFrame
    passages: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): ``share`` of all sizes, dealt by weight.

    Sources in the order of their code points, null last, have the ``weights`` in turn. A target
    stops at ``most`` times its source's size, and what it would exceed goes to the others by
    weight, until none is above. One row for each source is ordered in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    # With the first sources (by limit / weight) at their limits, the rest share what is left. Of all
    # such splits, the right one leaves the most for each unit of weight.
    by = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum(limit).over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by.rowsBetween(0, Window.unboundedFollowing))
    goal = F.sum("source_size").over(everywhere) * share
    rows = sizes.withColumn("weight", weight).withColumn("unit", (goal - capped) / open_weight)
    rows = rows.withColumn("unit", F.max("unit").over(everywhere))
    return rows.withColumn("target", F.least(limit, F.col("unit") * F.col("weight"))).drop("unit", "weight")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to size - 1, one for each seed.

    A swap-or-not shuffle: each round pairs i with k - i (mod size), and a hashed bit of the
    pair says whether the two change places.
    """

    def swap(i: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(step, *seed), size) - i, size)
        return F.when(F.xxhash64(F.greatest(i, partner), step, *seed).bitwiseAND(1) == 1, partner).otherwise(i)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def _slots(targets: DataFrame, block: int, draws: int, seed: int) -> DataFrame:
    """(shard, slot, source, copy, block, from_word, to_word): the blocks of each shard."""
    size, want = F.col("source_size"), F.round("target").cast("long")
    per_pass = F.ceil(size / block)
    need = F.floor(want / size) * per_pass + F.ceil(want % size / block)
    rows = targets.filter("source_size > 0 and target > 0").withColumns({"want": want, "need": need.cast("long")})
    all_need = F.sum("need").over(Window.partitionBy(F.lit(0)))
    upto = F.sum("need").over(Window.orderBy(F.col("source").asc_nulls_last())) / all_need
    rows = rows.withColumns({"high": upto, "low": upto - F.col("need") / all_need, "shards": F.ceil(all_need / draws)})
    rows = rows.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    rows = rows.repartition("source", "shard")

    # The multinomial draw: each of the shard's draws falls into the interval of one source.
    def drawn(k: Column) -> Column:
        u = F.xxhash64(F.lit(seed), F.col("shard"), k).bitwiseAND((1 << 40) - 1) / float(1 << 40)
        return (u >= F.col("low")) & (u < F.col("high"))

    rows = rows.withColumn("count", F.size(F.filter(F.sequence(F.lit(1), F.lit(draws)), drawn)))
    # Scaled to what the source owes in all; if it was never drawn, its blocks go to the last shard.
    mine = Window.partitionBy("source")
    so_far = F.sum("count").over(mine.orderBy("shard"))
    total = F.sum("count").over(mine)
    to = F.when(F.col("shard") == F.col("shards") - 1, F.col("need")).otherwise(
        F.coalesce(F.floor(so_far * F.col("need") / F.nullif(total, F.lit(0))), F.lit(0))
    )
    rows = rows.withColumn("to", to)
    since = F.coalesce(F.lag("to").over(mine.orderBy("shard")), F.lit(0))
    rows = rows.withColumn("since", since).filter("to > since").repartition("source", "shard")
    rows = rows.withColumn("slot", F.explode(F.sequence("since", F.col("to") - 1)))

    whole = F.floor(size / block)  # the last block may be shorter; it ends each pass
    place = F.col("slot") % per_pass
    rows = rows.withColumns({"copy": F.floor(F.col("slot") / per_pass), "place": place})
    index = F.when(F.col("place") < whole, permuted(F.col("place"), whole, F.lit(seed), F.col("source"), F.col("copy")))
    left = F.col("want") - F.col("copy") * size - F.col("place") * block
    start = F.coalesce(index, whole) * block
    rows = rows.withColumns({"block": F.coalesce(index, whole), "from_word": start})
    end = F.least(F.col("from_word") + F.least(F.lit(block), left), size)
    return rows.select("shard", "slot", "source", "copy", "block", "from_word", end.alias("to_word"))


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 256,
    draws: int = 1024,
    seed: int = 1,
) -> Mix:
    """Mix whole sources so that each gives its target of words (see ``source_targets``).

    ``block``: words in a block; ``draws``: blocks in a shard, about. The words taken from a
    source equal its rounded target, and no word is taken more often than ``most``, rounded up.
    Reruns agree. A null text has no words, a null source is a source of its own, null doc_ids
    take part, and of repeated rows each is a document. Without words the mix is empty.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.col(f"`{source}`").alias("source"),
        F.xxhash64(body).alias("digest"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"),
    ).checkpoint()

    # Positions in a source's stream in two steps, over about as many heaps as rows in one: no task
    # orders a whole source.
    heaps = F.lit(1 + int(rows.count() ** 0.5))
    rows = rows.withColumn("heap", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "digest"), heaps))
    ordered = Window.partitionBy("source", "heap").orderBy("doc_id", "digest")
    rows = rows.withColumns({"turn": F.row_number().over(ordered)})
    so_far = Window.partitionBy("source", "heap").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.sum("size").over(so_far) - F.col("size"))
    sums = rows.groupBy("source", "heap").agg(F.sum("size").alias("heap_size"))
    before = F.sum("heap_size").over(Window.partitionBy("source").orderBy("heap")) - F.col("heap_size")
    sums = sums.select(F.col("source").alias("of"), F.col("heap").alias("in"), before.alias("before"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("heap") == F.col("in"))
    rows = rows.join(sums, same).withColumn("start", F.col("start") + F.col("before")).drop("of", "in", "before")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).checkpoint()
    slots = _slots(targets, block, draws, seed).withColumnsRenamed({"source": "of", "block": "at"})
    span = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    parts = rows.filter("size > 0").withColumn("block", F.explode(span))
    parts = parts.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    first = F.greatest("from_word", "start")
    n_words = F.least(F.col("to_word"), F.col("start") + F.col("size")) - first
    keys = ["doc_id", "source", "digest", "heap", "turn"]
    passages = parts.select("shard", "slot", *keys, "copy", (first - F.col("start")).alias("first_word"), n_words.alias("n_words"))
    passages = passages.filter("n_words > 0").withColumn("turn", F.xxhash64("heap", "turn")).drop("heap")

    taken = passages.groupBy(F.xxhash64("source", "turn").alias("of")).agg(F.sum("n_words").alias("taken"))
    rows = rows.withColumn("turn", F.xxhash64("heap", "turn"))
    rows = rows.join(taken, F.xxhash64("source", "turn") == F.col("of"), "left").drop("of")
    rows = rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    documents = rows.select(
        "doc_id", "source", "digest", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return Mix(documents, passages)


def mixed_texts(docs: DataFrame, mix: Mix, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as the mix takes them: one for each copy of a document of which it takes
    words, with the words taken in their order and the white space after them. What it takes whole
    is unchanged. Repeated rows give as many copies as all of them together."""
    keys = ["doc_id", "source", "digest"]
    whole = mix.documents.groupBy(*keys).agg(F.max("size").alias("_mix_size"))
    parts = mix.passages.groupBy(*keys, "turn", "copy")
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("part"))
    parts = parts.groupBy(*keys).agg(F.collect_list("part").alias("_mix_parts"))
    parts = parts.select(F.xxhash64(*keys).alias("_mix_of"), "_mix_parts")
    whole = whole.select(F.xxhash64(*keys).alias("_mix_all"), "_mix_size")
    parts = parts.join(whole, F.col("_mix_of") == F.col("_mix_all")).drop("_mix_all")

    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key = F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{source}`"), F.xxhash64(body))
    rows = docs.withColumn("_mix_key", key).dropDuplicates(["_mix_key"])
    rows = rows.join(parts, F.col("_mix_key") == F.col("_mix_of")).withColumn("_mix_part", F.explode("_mix_parts"))
    taken = F.aggregate("_mix_part", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])
    words = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform("_mix_part", lambda p: F.slice(words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))
    new = F.when(taken == F.col("_mix_size"), F.col(f"`{text}`")).otherwise(F.array_join(F.flatten(cut), ""))
    return rows.select(*[new.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
