"""Readers that conform an input to its declared schema.

Parquet and CSV are supported. Declared columns are bound by name and cast
to their declared type; columns the schema does not know are kept after the
declared ones so that extra extract fields flow through to detail outputs.
CSV files are read as Latin-1 text with a header, because spreadsheet
extracts arrive that way. Large files are read by many tasks, unless a text
holds a line break: then each file is read by one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cashcast.sources import schemas


_THOUSANDS = r"^\s*[-+]?\d{1,3}(,\d{3})+(\.\d*)?\s*$"


def _numeric_text(c: Column, target) -> Column:
    """Cast text, with or without thousands separators, to a number; blanks and unparsable text give null."""
    plain = F.when(c.rlike(_THOUSANDS), F.replace(c, F.lit(","))).otherwise(c)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(plain).try_cast(target)


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename known headers, cast declared columns, keep extra columns last.

    A spreadsheet may hold NaN in number columns; NaN means "no value" and
    becomes null. Declared columns that the forecast does not need
    (``schemas.OPTIONAL``) are null if the input lacks them.
    """
    renames = renames or {}
    for src, dst in renames.items():
        if src in df.columns and src != dst:
            df = df.withColumnRenamed(src, dst)
    absent = [f for f in schema.fields if f.name in schemas.OPTIONAL and f.name not in df.columns]
    df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    types = dict(df.dtypes)
    declared = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if types[f.name] == f.dataType.simpleString():
            out = c
        elif types[f.name] == "string" and f.dataType.simpleString() != "string":
            out = _numeric_text(c, f.dataType)
        else:
            out = c.cast(f.dataType)
        if isinstance(f.dataType, DoubleType):
            out = F.nanvl(out, F.lit(None).cast("double"))
        declared.append(out.alias(f.name))
    names = {f.name for f in schema.fields}
    extra = [F.col(f"`{n}`") for n in df.columns if n not in names]
    return df.select(*declared, *extra)


def _fmt(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.lower().endswith(".csv") else "parquet"


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted text of the CSV files goes on in the next line, which leaves a line with an odd number of quotes."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def load_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The stored table as it is: parquet, or Latin-1 CSV text with a header, empty text as null."""
    if _fmt(path, fmt) == "csv":
        raw = spark.read.csv(path, header=True, encoding="ISO-8859-1", multiLine=_breaks_lines(spark, path), escape='"')
        return raw.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns))
    return spark.read.parquet(path)


def conform_where(
    raw: DataFrame,
    schema: StructType,
    renames: dict[str, str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Conform a stored table, applying ``where`` to the stored columns first.

    On parquet the filter then reaches the scan as a pushed filter; it should
    be a superset test (it may keep rows that later filters drop). CSV text
    is conformed first, since its stored columns are text.
    """
    if where is None:
        return conform(raw, schema, renames)
    if all(t == "string" for _, t in raw.dtypes):
        return conform(raw, schema, renames).filter(where)
    return conform(raw.filter(where), schema, renames)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    renames: dict[str, str] | None = None,
    fmt: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a parquet or CSV table and conform it to ``schema``."""
    return conform_where(load_raw(spark, path, fmt), schema, renames, where)


def read_ledger(spark: SparkSession, path: str, fmt: str | None = None, where: Column | None = None) -> DataFrame:
    return read_table(spark, path, schemas.LEDGER, schemas.LEDGER_CSV_NAMES, fmt, where)


def conform_plan(rows: DataFrame, months: tuple[str, ...] | None = None) -> DataFrame:
    """The plan with the amount columns named in ``months`` (else those of the declared schema); none may lack."""
    keys = [f for f in schemas.REVENUE_PLAN.fields if f.dataType != schemas.MONEY]
    months = months or tuple(f.name for f in schemas.REVENUE_PLAN.fields if f.dataType == schemas.MONEY)
    schema = StructType([*keys, *(StructField(m, schemas.MONEY) for m in months)])
    return conform(rows, schema, {**schemas.PLAN_CSV_NAMES, **{month_header(m): m for m in months}})


def read_revenue_plan(
    spark: SparkSession, path: str, fmt: str | None = None, months: tuple[str, ...] | None = None
) -> DataFrame:
    return conform_plan(load_raw(spark, path, fmt), months)


def month_header(column: str) -> str:
    """A plan month's header in spreadsheet extracts: fcst_2024_07 is headed Jul'24 Fcst."""
    return dt.datetime.strptime(column, "fcst_%Y_%m").strftime("%b'%y Fcst")


def read_customer_map(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.CUSTOMER_MAP, schemas.CUSTOMER_MAP_CSV_NAMES, fmt)


def read_owner_map(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.OWNER_MAP, schemas.OWNER_MAP_CSV_NAMES, fmt)


def read_holiday_calendar(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.HOLIDAY_CALENDAR, None, fmt)
