"""Mix sources to target weights without repeating any text too often.

Each source gets a share of the mix by weight, but at most `epochs` times its own words; what
a full source cannot take goes to the others by weight. A source's texts are then taken in
whole repetitions, and a seeded choice of them once more, so that the words meet the target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import free_name, stored

#: Texts are chosen by slot, a hash range; only a source's last slot is looked at text by text.
SLOTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_turn(*weights: float) -> Callable[[Column, Column], Column]:
    """Weights dealt to the sources in turn, in code point order with NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return lambda source, size: F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights)).cast("double")


def by_size(power: float) -> Callable[[Column, Column], Column]:
    """Weights that follow a source's words to a power; under 1 this favours small sources."""
    return lambda source, size: F.pow(size.cast("double"), F.lit(power))


def water_filled(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Adds `target` to rows of source, source_size and weight, one for each source.

    Sources are filled in the order in which a rising level, in words per unit of weight,
    reaches their cap. There is one row for each source, and only such rows meet here.
    """
    cap = F.col("source_size") * epochs
    level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum("cap").over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    filled = (
        sources.where("weight > 0 and source_size > 0")
        .withColumn("cap", cap)
        .withColumn("words", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("words") - before) / rest)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("source"), F.col("level").alias("level")))).over(everything)["level"])
        .select(F.col("source").alias("filled"), F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )
    return sources.join(filled, sources["source"].eqNullSafe(filled["filled"]), "left").select(sources["*"], F.coalesce("target", F.lit(0.0)).alias("target"))


def mixed(
    docs: DataFrame,
    weight: Callable[[Column, Column], Column],
    share: float = 1.5,
    epochs: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 17,
) -> DataFrame:
    """``docs`` with a struct column `mix`: size, source_size, target and copies of each text.

    Sizes are words. The mix has ``share`` times the words of all texts, if the caps allow it.
    A text without words, or a source without any, is taken once. Rows that repeat an id are
    taken or left together. A column `mix` already there stays, and the new one gets
    underscores before its name.
    """
    dice = F.xxhash64(F.lit(seed), docs[id_column])
    sized = docs.select(docs[source_column].alias("source"), word_count(docs[text_column]).alias("size"), dice.alias("dice"), _slot(dice).alias("slot"))
    slots = stored(sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    sources = sources.withColumn("weight", weight(F.col("source"), F.col("source_size")))
    targets = water_filled(sources, share, epochs).withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)))
    targets = stored(targets.withColumn("more", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))), "mix-targets")

    running = Window.partitionBy("source").orderBy("slot")
    upto = slots.withColumn("upto", F.sum("slot_size").over(running)).withColumnRenamed("source", "s")
    last = (
        targets.join(upto, targets["source"].eqNullSafe(upto["s"]) & (upto["upto"] > targets["more"]))
        .groupBy("source")
        .agg(F.min(F.struct("slot", (F.col("more") - F.col("upto") + F.col("slot_size")).alias("open"))).alias("last"))
        .select(F.col("source").alias("s"), F.col("last.slot").alias("last_slot"), "last.open")
    )
    last = stored(last, "mix-last-slots")
    edge = sized.join(last, sized["source"].eqNullSafe(last["s"]) & (sized["slot"] == last["last_slot"]))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("dice"))
    cut = edge.withColumn("upto", upto).where("upto - size / 2 <= open").groupBy("source").agg(F.max("dice").alias("last_dice")).withColumnRenamed("source", "c")
    plan = targets.join(last, targets["source"].eqNullSafe(last["s"]), "left").join(cut, targets["source"].eqNullSafe(cut["c"]), "left")
    plan = stored(plan.select(targets["source"].alias("mix_source"), "source_size", "target", "whole", "last_slot", "last_dice"), "mix-plan")

    name = free_name(docs, "mix")
    slot = _slot(dice)
    again = (slot < plan["last_slot"]) | ((slot == plan["last_slot"]) & (dice <= plan["last_dice"]))
    size = word_count(docs[text_column])
    copies = F.when(size > 0, plan["whole"] + F.when(again, 1).otherwise(0)).otherwise(F.lit(1)).cast("int")
    joined = docs.join(plan, docs[source_column].eqNullSafe(plan["mix_source"]), "left")
    return joined.select(docs["*"], F.struct(size.alias("size"), plan["source_size"], plan["target"], copies.alias("copies")).alias(name))


def _slot(dice: Column) -> Column:
    """The slot of a hash; slots follow the order of the hashes."""
    return (F.shiftright(dice, 52) + SLOTS // 2).cast("int")
