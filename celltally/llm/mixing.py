"""Interleave sources so that every prefix of a training run holds their target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: About the sum of all weights: the smallest share that a source can have is one part of these.
RESOLUTION = 10**12
#: Levels of the tree of sources; enough to tell apart any two weights of this resolution.
LEVELS = 50


def units_by_size(sizes: DataFrame, exponent: float = 0.5, resolution: int = RESOLUTION) -> DataFrame:
    """(source, units): a weight in proportion to each source's ``size`` to the
    power ``exponent``, in parts of about ``resolution``; one at least. An
    exponent below 1 gives small sources more than their share of the bytes."""
    total = Window.partitionBy()
    power = F.pow(F.col("size").cast("double"), F.lit(float(exponent)))
    return sizes.select(
        "source", F.greatest(F.lit(1), F.round(power / F.sum(power).over(total) * resolution)).cast("bigint").alias("units")
    )


def tree_paths(units: DataFrame) -> DataFrame:
    """(source, units, round_length, path): how the turns of each source spread over the slots.

    Sources are the leaves of a binary tree whose halves weigh about the same.
    A node hands its turns to its two children in proportion to their exact weights,
    rounded to the nearest turn. ``path`` has the steps from the leaf to the
    root; ``slot_of`` follows it. So after any number of slots a source has had its
    share to within two turns, and mostly one. ``units`` has one row per source, with a whole number above 0."""
    by_weight = Window.orderBy("units", "source")
    middle = 2 * F.sum("units").over(by_weight.rowsBetween(Window.unboundedPreceding, 0)) - F.col("units")
    coded = units.select("source", F.col("units").cast("bigint").alias("units")).select(
        "source", "units", F.sum("units").over(Window.partitionBy()).alias("round_length"), middle.alias("middle")
    )
    code = F.floor(F.col("middle") / (2.0 * F.col("round_length")) * 2.0**LEVELS)
    nodes = coded.withColumn("code", code).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    nodes = nodes.withColumn("node", F.call_function("shiftright", "code", F.lit(LEVELS) - F.col("level")))
    nodes = nodes.withColumn("weight", F.sum("units").over(Window.partitionBy("level", "node")))
    nodes = nodes.withColumn("parent", F.lag("weight").over(Window.partitionBy("source").orderBy("level")))
    step = F.struct(
        (-F.col("level")).alias("order"), "weight", "parent", (1 - F.col("node") % 2).cast("int").alias("first")
    )
    return nodes.groupBy("source", "units", "round_length").agg(
        F.array_sort(F.collect_list(F.when(F.col("parent") > F.col("weight"), step))).alias("path")
    )


def slot_of(turn: Column, path: Column) -> Column:
    """The slot of a source's turn, both counted from 0. No two turns share one.

    The first child of a node has had round(k * weight / parent) of its first k turns, the second one the rest."""

    def up(n: Column, step: Column) -> Column:
        doubled = (2 * n + 1).cast("decimal(20,0)") * step["parent"].cast("decimal(17,0)")
        return F.call_function("div", doubled - step["first"], (2 * step["weight"]).cast("decimal(18,0)"))

    return F.aggregate(path, turn.cast("bigint"), up)


def schedule(units: DataFrame) -> DataFrame:
    """(source, turn, units, round_length, release, deadline, slot): one round of the schedule.

    A source with u of W units gets u turns in W slots; the next round repeats the
    pattern. Its exact share would put turn i between slot floor(i * W / u), the
    release, and slot ceil((i + 1) * W / u), the deadline."""
    turns = tree_paths(units).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("units") - 1)))
    share = F.col("round_length") / F.col("units")
    return turns.select(
        "source", "turn", "units", "round_length",
        F.floor(F.col("turn") * share).alias("release"),
        F.ceil((F.col("turn") + 1) * share).alias("deadline"),
        slot_of(F.col("turn"), F.col("path")).alias("slot"),
    )


def text_size(text: str) -> Column:
    """Bytes of a text in UTF-8 plus one; one for null."""
    return F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("bigint") + 1


def mix(
    docs: DataFrame,
    source: str | Column = "source",
    size: Column | None = None,
    units: DataFrame | None = None,
    block_bytes: int = 1 << 16,
    buckets: int = 256,
    seed: int = 5,
) -> DataFrame:
    """``docs`` with their place in a mix of all sources: ``mix_slot``, the slot
    of the document's block, and ``mix_offset``, its byte offset in its source.
    Sorted by both, every prefix holds each source's weight to within two
    blocks, mostly one, as long as no source has run out; the others then go on in
    their proportions. There may be any number of sources.

    Each source's documents are taken in a random order and cut into blocks of
    ``block_bytes`` of text; a document belongs to the block in which it starts.
    A source is spread over ``buckets`` groups, whose byte totals are summed
    first, so that a source with a third of all rows is numbered by many tasks.

    ``units`` (source, units) sets the weights, by default ``units_by_size``. All
    documents stay. A null source is a source of its own, a source without units
    comes after the mix with slot null. ``size`` is what a document weighs, by default the
    bytes of its ``text`` plus one.
    Columns named ``mix_slot`` or ``mix_offset`` are replaced.
    """
    docs = docs.drop("mix_slot", "mix_offset")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    source = F.col(source) if isinstance(source, str) else source
    size = text_size("text") if size is None else size
    key = F.xxhash64(F.lit(seed), *columns)
    rows = docs.select(
        F.struct(*columns).alias("_row"), source.alias("_source"), size.alias("_size"), key.alias("_key"),
        F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket"),
    )
    totals = (
        docs.select(source.alias("source"), F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"), size.alias("size"))
        .groupBy("source", "bucket")
        .agg(F.sum("size").alias("size"))
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    plan = tree_paths(units if units is not None else units_by_size(totals.groupBy("source").agg(F.sum("size").alias("size"))))
    paths = plan.select(F.col("source").alias("_planned"), "path")

    before = Window.partitionBy("_source", "_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .join(starts, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_bucket") == F.col("bucket")), "left")
        .withColumn("_offset", F.col("start") + F.col("_before"))
        .withColumn("_block", F.floor(F.col("_offset") / block_bytes))
        .join(paths, F.col("_source").eqNullSafe(F.col("_planned")), "left")
    )
    slot = slot_of(F.col("_block"), F.col("path"))
    return placed.select("_row.*", slot.alias("mix_slot"), F.col("_offset").alias("mix_offset"))


def in_mixed_order(mixed: DataFrame, partitions: int | None = None) -> DataFrame:
    """The documents of ``mix`` in the order of the mix, its two columns dropped:
    partition after partition, and so file after file once written."""
    spark = mixed.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = mixed.agg(F.max("mix_slot")).first()[0]
    part = F.coalesce(F.floor(F.col("mix_slot") * n / ((last or 0) + 1)).cast("int"), F.lit(n))
    return (
        mixed.repartitionById(n + 1, part)
        .sortWithinPartitions("mix_slot", "mix_offset")
        .drop("mix_slot", "mix_offset")
    )
