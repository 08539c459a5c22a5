"""Exact deduplication that shuffles only rows which may have a copy.

The first pass puts a hash of every text into a Bloom filter of hashes seen more than
once. The second pass asks the filter about every row: most rows are certainly unique and
go straight to the output; the others are grouped by SHA-256 of the normalised text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cashcast.llm.bloom import filter_of, possibly_in
from cashcast.llm.tables import ascii_lower, masked, unmasked, with_group


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z only; a null text equals an empty
    one. Adds keep_id (the largest id of the group), group_size, kept and text_sha256 (of the
    normalised text in UTF-8). Null ids rank below all others. Of rows that also share the
    largest id exactly one is kept; which of them is not defined.
    """
    rows, at = masked(docs)
    text = F.coalesce(F.col(at[text_column]), F.lit(""))
    # Texts that are equal here have equal hashes in full lower case too, which is cheaper to build.
    rows = rows.withColumn("id", F.col(at[id_column])).withColumn("mark", F.xxhash64(F.lower(text)))
    rows = possibly_in(rows, "mark", filter_of(rows, "mark", repeated=True), "suspect").drop("mark")
    sha = F.sha2(ascii_lower(text), 256)

    unique = rows.where(~F.col("suspect")).select("*", sha.alias("sha"))
    unique = unique.withColumns({"keep": F.col("id"), "n": F.lit(1).cast("long"), "copy": F.lit(1)})

    suspects = rows.where("suspect").select("*", sha.alias("sha"))
    suspects = with_group(
        suspects, ["sha"], "id",
        {"n": F.count("*"), "keep": F.max("id")}, {"n": F.sum("n"), "keep": F.max("keep")},
    )
    same_row = Window.partitionBy("sha", "part", "id").orderBy("id")
    suspects = suspects.withColumn("copy", F.row_number().over(same_row))

    columns = [*at.values(), "id", "sha", "keep", "n", "copy"]
    kept = F.col("id").eqNullSafe(F.col("keep")) & (F.col("copy") == 1)
    return unmasked(
        unique.select(columns).unionByName(suspects.select(columns)),
        at,
        {"keep_id": F.col("keep"), "group_size": F.col("n"), "kept": kept, "text_sha256": F.col("sha")},
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of equal texts, that with the largest id, with the input's columns."""
    rows, at = masked(docs)
    found = exact_duplicates(rows, at[id_column], at[text_column])
    return unmasked(found.where("kept"), at)
