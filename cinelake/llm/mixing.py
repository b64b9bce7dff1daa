"""Mix sources to target weights along a curriculum.

Each source gets a share of all words by its weight, and a schedule that says
how much of that share is wanted at each time of the training. Its documents, in
a fixed shuffled order and repeated as often as needed, meet the wanted words one
after another. Integrating the schedule gives the words wanted up to a time;
inverting that gives the time at which a document is due. Sorted by it, the
documents of all sources form the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinelake.llm.order import range_sorted, running_totals

WORD = r"[^\x20\x09-\x0D]+"
# How much of a source is wanted at evenly spaced times, by its place among the weights:
# the heaviest sources early, the lightest late.
CURRICULUM = ((3.0, 2.0, 1.0), (1.0, 1.0, 1.0), (1.0, 2.0, 3.0))


def due_time(share: Column, schedule: Sequence[float]) -> Column:
    """When, from 0 to 1, ``share`` of a source's words has been wanted.

    The wanted amount runs straight between the evenly spaced values of ``schedule``
    (two or more, all above 0), so its integral is quadratic in each span.
    """
    width = 1 / (len(schedule) - 1)
    areas = [(a + b) / 2 * width for a, b in zip(schedule, schedule[1:])]
    due, done = F.lit(1.0), 1.0
    for i in reversed(range(len(areas))):
        done -= areas[i] / sum(areas)
        low, slope = schedule[i], (schedule[i + 1] - schedule[i]) / width
        more = F.greatest(share - done, F.lit(0.0)) * sum(areas)
        inside = i * width + 2 * more / (low + F.sqrt(F.greatest(low * low + 2 * slope * more, F.lit(0.0))))
        due = inside if i == len(areas) - 1 else F.when(share < done + areas[i] / sum(areas), inside).otherwise(due)
    return F.least(due, F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Words wanted from each source, given one row ``source, source_size`` for each.

    Sources sorted by code point, null last, take ``weights`` in turn and share the sum of
    all sizes. None gets more than ``most`` times its size; what is over goes to the
    others by weight. Adds ``rank, class`` (the place of its weight), ``start`` (words of the
    sources before it) and ``target``.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    named = sizes.withColumn("rank", F.row_number().over(by_name) - 1).withColumn("class", F.col("rank") % len(weights))
    named = named.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("class") + 1))
    earlier = by_name.rowsBetween(Window.unboundedPreceding, -1)
    named = named.withColumn("start", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
    # Filled to one level per unit of weight; the sources full soonest stop first.
    named = named.withColumn("full", most * F.col("source_size") / F.col("weight"))
    soonest, every = Window.orderBy("full", "rank"), Window.partitionBy()
    before = F.coalesce(F.sum("source_size").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    named = named.withColumn("level", (F.sum("source_size").over(every) - most * before) / left)
    open_levels = F.when(F.col("full") > F.col("level"), F.struct("full", "rank", "level"))
    named = named.withColumn("level", F.min(open_levels).over(every)["level"])
    target = F.least(F.col("full"), F.coalesce("level", "full")) * F.col("weight")
    return named.select("source", "source_size", "rank", "class", "start", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3,
                curriculum: Sequence[Sequence[float]] = CURRICULUM, key: str = "doc_id") -> DataFrame:
    """How many words of each document the mix takes, and when.

    ``docs`` needs ``doc_id, source`` and ``text``; other columns are ignored. A source's
    documents stand in the order of their doc_id hash and are taken from the first word
    on, over and over, until the source's target is met; the last one may be taken
    in part. Returns one row per row of ``docs``: ``doc_id, size`` (words), ``source_size,
    target, taken`` (words, repeats counted) and ``due``, for each time the document is
    taken the time from 0 to 1. A null or blank text has no words, is taken never and
    has no time. Null sources are one source. Reruns give the same mix. ``key`` may name a
    column that tells rows with equal or no doc_ids apart; it is then returned too.
    """
    ids = list(dict.fromkeys(["doc_id", key]))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(*ids, "source", words.alias("size"), F.xxhash64("doc_id").alias("spread"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    known = targets.withColumnRenamed("source", "name")
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    rows = running_totals(rows, ["rank", "spread", "doc_id", "size", *ids[1:]], "size")
    size, at = F.col("size"), F.col("before") - F.col("start")
    wanted = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.expr("cast(round(target) AS bigint) div source_size")).otherwise(0)
    part = F.greatest(F.least(wanted - rounds * F.col("source_size") - at, size), F.lit(0))
    taken = rounds * size + part
    times = F.when(taken > 0, F.expr("ceil(taken / size)")).otherwise(0)
    rows = rows.withColumn("taken", taken.cast("long")).withColumn("times", times.cast("int")).withColumn("at", at)

    def due(turn: Column) -> Column:
        share = (turn * F.col("source_size") + F.col("at") + size / 2) / F.col("target")
        result = due_time(share, curriculum[0])
        for i in range(1, len(weights)):
            result = F.when(F.col("class") == i, due_time(share, curriculum[i % len(curriculum)])).otherwise(result)
        return result

    turns = F.slice(F.sequence(F.lit(0), F.lit(most)), F.lit(1), F.col("times"))
    return rows.select(*ids, "size", "source_size", "target", "taken", F.transform(turns, due).alias("due"))


def mixed_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` in training order, each as often as ``mix`` takes it.

    A document taken in part at last is cut after that many words, which are then
    joined by single spaces. ``key`` names a column of both that is unique and never null.
    """
    plan = mix.select(F.col(key).alias("_key"), "size", "taken", F.posexplode("due").alias("turn", "at"))
    rows = docs.join(plan.select("_key", F.struct("size", "taken", "turn", "at").alias("_mix")), F.col(key) == F.col("_key"))
    left = (F.col("_mix.taken") - F.col("_mix.turn") * F.col("_mix.size")).cast("int")
    words = F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    cut = F.when(left < F.col("_mix.size"), F.array_join(F.slice(words, F.lit(1), left), " ")).otherwise(F.col("text"))
    return range_sorted(rows.withColumn("text", cut), "_mix.at", key).select(*[F.col(f"`{c}`") for c in docs.columns])
