"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words. Sources first get a
target number of words each; the highest quotients then turn targets into whole
blocks, once between sources and once between the shards of a source. Within a
shard, documents lie in a seeded random order on a line of words, and the shard
takes its blocks from the start of that line, going round again if it takes
more than it holds. Shards too small for their blocks pass the rest on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimescope.plans.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 10
SHARDS = 1024


def apportion(parties: DataFrame, within: list[str], party: str, votes: Column, seats: Column) -> DataFrame:
    """Adds ``quota``, the whole seats of each party by highest quotients.

    The seats of each group of ``within`` go one by one to the party with the
    highest votes / (2 * seats held + 1); equal quotients go to the lesser
    party. With m parties, votes v, V in total and N seats, no party can end
    below v * (N - m / 2) / V or above v * (N + m / 2) / V rounded, so only the
    seats between these bounds are ranked, about two for each party.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    counted = parties.withColumns({"_votes": votes.cast("double"), "_seats": seats.cast("long")}).withColumns(
        {"_all": F.sum("_votes").over(group), "_half": F.count(F.when(F.col("_votes") > 0, 1)).over(group) / 2 + 1}
    )
    part = lambda n: F.coalesce(F.try_divide(F.col("_votes") * n, F.col("_all")), F.lit(0.0))
    bounded = counted.withColumns({
        "_low": F.greatest(F.lit(0), F.floor(part(F.col("_seats") - F.col("_half")) + 0.5) - 1),
        "_high": F.ceil(part(F.col("_seats") + F.col("_half")) + 0.5),
    }).withColumn("_open", F.col("_seats") - F.sum("_low").over(group))
    order = group.orderBy(F.desc(F.col("_votes") / (2 * F.col("_seat") + 1)), party)
    won = (
        bounded.where((F.col("_votes") > 0) & (F.col("_high") > F.col("_low")))
        .select(*within, party, "_votes", "_open", F.explode(F.sequence(F.col("_low"), F.col("_high") - 1)).alias("_seat"))
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.col("_open"))
        .groupBy(*within, party).agg(F.count(F.lit(1)).alias("_won"))
    )
    joined = bounded.join(won, [*within, party], "left").withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0)))
    return joined.select(*parties.columns, "quota")


def source_targets(sizes: DataFrame, weights: tuple, most: int) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources by code point, null last, take the weights in turn. A source stops
    at ``most`` times its size; what it leaves is shared by weight among the
    rest, until none is above. That is one level of words per weight for all
    sources below their limit, found from running sums in order of limit per
    weight."""
    everywhere = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everywhere.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    filling = everywhere.orderBy("_fills", F.asc_nulls_last("source"))
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(most))
        .withColumn("_fills", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("_weight").over(rest))
        # The level rises as long as the sources before it are full, and falls after.
        .withColumn("_level", F.max("_level").over(everywhere))
    )
    target = F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("_weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: tuple = WEIGHTS, most: int = 3, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns one row per document row: ``id_col``, ``source_col``, size (words),
    source_size, target (words of its source in the mix) and taken (words taken
    from the document, repeats counted, at most ``most`` times its size). Equal
    input and seed give an equal mix. A null or empty text has size 0 and gives
    nothing; null is a source like any other. Repeated rows are documents of
    their own, told apart by nothing, and so share alike.
    """
    checkpoint_root(documents.sparkSession)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("turn"),
    ).withColumn("shard", F.pmod("turn", F.lit(shards)).cast("int")).checkpoint()

    # Joins and groups by a key that is never null.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("key")
    shard_sizes = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).select(key, "source", "shard", "shard_size")
    targets = source_targets(shard_sizes.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    sources = apportion(targets.select(key, "*", blocks.alias("blocks")), [], "key", F.col("target"), F.col("blocks"))
    by_shard = shard_sizes.drop("source").join(sources.select("key", "source_size", "target", F.col("quota").alias("blocks")), "key")
    # A shard gives at most ``most`` times its size. What that leaves of the
    # target goes to shards with room, in part blocks if need be.
    limit, shards_of = F.col("shard_size") * most, Window.partitionBy("key")
    earlier = shards_of.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = apportion(by_shard, ["key"], "shard", F.col("shard_size"), F.col("blocks")).withColumn(
        "words", F.least(F.col("quota") * block_words, limit)
    ).withColumn("left", F.round("target").cast("long") - F.sum("words").over(shards_of) - F.coalesce(F.sum(limit - F.col("words")).over(earlier), F.lit(0)))
    quotas = dealt.select(
        "key", "shard", "shard_size", "source_size", "target",
        (F.col("words") + F.greatest(F.lit(0), F.least(limit - F.col("words"), F.col("left")))).alias("words"),
    )
    line = Window.partitionBy("key", "shard").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("key", key).withColumn("before", F.coalesce(F.sum("size").over(line), F.lit(0))).join(quotas, ["key", "shard"])
    rounds = F.coalesce(F.expr("try_divide(words - words % shard_size, shard_size)"), F.lit(0)).cast("long")
    left = F.col("words") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("before")))
    return placed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", taken.cast("long").alias("taken")
    )
