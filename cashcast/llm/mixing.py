"""Mixing sources along a curriculum whose weights change during training.

Each source has a schedule: its weight at evenly spaced moments of training, linear in
between. The integral of the schedule sets how many words the source gives in all; its
running integral is the cumulative demand. Documents of a source stand in a fixed random
order, so a document covers an interval of that demand, and inverting the demand tells at
which moment of training (0 to 1) it is due. Sorting by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cashcast.llm.tables import WORD, masked, unmasked

#: Weights of 5, 2 and 1 over the whole training; heavy sources fade while light ones grow.
SCHEDULES = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
MAX_REPEATS = 3

Schedules = Sequence[Sequence[float]]


def integral(schedule: Sequence[float]) -> float:
    """Mean weight over training of a schedule with linear steps."""
    steps = list(zip(schedule, schedule[1:], strict=False))
    return sum(a + b for a, b in steps) / 2 / len(steps)


def due(demand: Column, schedule: Sequence[float]) -> Column:
    """Moment of training (0 to 1) at which a share ``demand`` of the source's words is used up."""
    steps = list(zip(schedule, schedule[1:], strict=False))
    area = demand * F.lit(sum(a + b for a, b in steps) / 2)
    moment, before = F.lit(None).cast("double"), 0.0
    for i, (a, b) in enumerate(steps):
        left = F.greatest(area - before, F.lit(0.0))
        # Solves a*t + (b - a)*t*t/2 = left for t within this step.
        root = F.sqrt(F.greatest(F.lit(a * a) + 2 * (b - a) * left, F.lit(0.0)))
        within = F.when(left > 0, 2 * left / (a + root)).otherwise(0.0)
        before += (a + b) / 2
        last = i == len(steps) - 1
        moment = F.when(moment.isNull() & (F.lit(last) | (area <= before)), (i + F.least(within, F.lit(1.0))) / len(steps)).otherwise(moment)
    return moment


def source_targets(sizes: DataFrame, schedules: Schedules = SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    Expects one row per source with source and source_size; adds turn (which schedule the
    source follows) and target. Sources in code-point order take the schedules in turn and
    share the sum of all sizes by weight. No target exceeds ``max_repeats`` times its source's
    size; what is above goes to the others by weight, until none is above.
    """
    everything = Window.partitionBy()
    weights = F.array(*(F.lit(integral(s)) for s in schedules))
    turn = F.pmod(F.row_number().over(everything.orderBy("source")) - 1, F.lit(len(schedules)))
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    ranked = sizes.withColumn("turn", turn).withColumn("weight", F.get(weights, F.col("turn"))).withColumn("limit", limit)
    # In the order in which sources run out, one does if its limit is within its share of what is left.
    filling = everything.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    words = F.sum("source_size").over(everything)
    words_left = words - F.coalesce(F.sum("limit").over(filling), zero)
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), zero)
    ranked = ranked.withColumn("words", words).withColumn("full", F.col("limit") * weight_left <= F.col("weight") * words_left)
    used = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), zero)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    share = F.least(F.col("weight") * (F.col("words") - used) / open_weight, "limit")
    return ranked.select("source", "source_size", "turn", F.when(F.col("full"), F.col("limit")).otherwise(share).alias("target"))


def _placed(docs: DataFrame, id_column: str, text_column: str, source_column: str, schedules: Schedules, max_repeats: int) -> tuple[DataFrame, dict[str, str]]:
    """Each document's place in the cumulative demand of its source."""
    rows, at = masked(docs)
    text = F.col(at[text_column])
    rows = rows.select(
        *at.values(),
        # Never null, so that it can be joined on; the null source comes last.
        F.coalesce(F.concat(F.lit("="), F.col(at[source_column])), F.lit("~")).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(at[id_column]), text).alias("order"),
    )
    # 4096 ranges of the order split a large source over many tasks.
    rows = rows.withColumn("range", F.shiftrightunsigned("order", 52)).repartition("source", "range")
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), schedules, max_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.drop("range_size").join(targets, "source")

    within = Window.partitionBy("source", "range").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(ranges, ["source", "range"])
    placed = placed.withColumn("start", F.col("range_start") + F.sum("size").over(within) - F.col("size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    placed = placed.withColumn("passes", passes)
    rest = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    return placed.withColumn("again", F.greatest(F.least(rest - F.col("start"), "size"), F.lit(0))), at


def _due(schedules: Schedules, number: Column) -> Column:
    """Moment at which pass ``number`` (from 0) over the source comes to a document."""
    demand = F.least((F.col("start") + number * F.col("source_size")) / F.col("target"), F.lit(1.0))
    return F.coalesce(*(F.when(F.col("turn") == i, due(demand, s)) for i, s in enumerate(schedules)))


def mixing_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", schedules: Schedules = SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every document with the words that the mix takes of it, in the order of first use.

    Adds size (words of the text, 0 for null), source_size, target (of its source), taken
    (words taken, repeats counted) and due (0 to 1; null if nothing is taken, which comes last).
    A source's taken words add up to its target, rounded to a word: all its documents are taken
    equally often, and then those first in the source's random order once more, the last of them
    in part. The order depends on ids and texts only, so reruns agree. Repeated rows count each.
    """
    placed, at = _placed(docs, id_column, text_column, source_column, schedules, max_repeats)
    placed = placed.withColumn("taken", F.col("passes") * F.col("size") + F.col("again"))
    placed = placed.withColumn("due", F.when(F.col("taken") > 0, _due(schedules, F.lit(0))))
    placed = placed.orderBy(F.col("due").asc_nulls_last(), "order")
    return unmasked(placed, at, {name: F.col(name) for name in ("size", "source_size", "target", "taken", "due")})


def mixed_corpus(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", schedules: Schedules = SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with the input's columns.

    Documents are never cut: one that the plan takes in part comes in whole if at least half of
    it is taken, else not. Documents without words are not taken.
    """
    placed, at = _placed(docs, id_column, text_column, source_column, schedules, max_repeats)
    copies = F.col("passes") + (2 * F.col("again") >= F.col("size")).cast("long")
    placed = placed.where((F.col("size") > 0) & (copies > 0))
    placed = placed.withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    return unmasked(placed.orderBy(_due(schedules, F.col("number")), "order"), at)
