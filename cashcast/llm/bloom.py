"""Bloom filters as small tables of 64-bit words.

A 64-bit mark picks one word and three of its bits. The table has at most ``words`` rows
of 16 bytes, whatever the input, so it is safe to broadcast; when it fills up it lets more
rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 22


def _word(mark: Column, words: int) -> Column:
    return F.pmod(mark, F.lit(words))


def _bits(mark: Column) -> Column:
    """Three bits out of 64, picked by parts of the mark that do not pick the word."""
    one = F.lit(1).cast("long")
    picked = [F.shiftrightunsigned(mark, n).bitwiseAND(F.lit(63)).cast("int") for n in (40, 48, 56)]
    a, b, c = (F.call_function("shiftleft", one, n) for n in picked)
    return a.bitwiseOR(b).bitwiseOR(c)


def filter_of(rows: DataFrame, mark: str, repeated: bool = False, words: int = WORDS) -> DataFrame:
    """Filter of all marks, or only of those that occur in more than one row."""
    found = rows.select(_word(F.col(mark), words).alias("word"), _bits(F.col(mark)).alias("bits"))
    if repeated:
        found = found.groupBy("word", "bits").count().where("count > 1")
    return found.groupBy("word").agg(F.bit_or("bits").alias("filter"))


def possibly_in(rows: DataFrame, mark: str, found: DataFrame, flag: str, words: int = WORDS) -> DataFrame:
    """Add a boolean column: false means that the row's mark is certainly not in the filter."""
    bits = _bits(F.col(mark))
    known = found.withColumnRenamed("word", "_word")
    joined = rows.join(F.broadcast(known), _word(F.col(mark), words) == F.col("_word"), "left")
    hit = F.coalesce(F.col("filter").bitwiseAND(bits) == bits, F.lit(False))
    return joined.withColumn(flag, hit).drop("_word", "filter")
