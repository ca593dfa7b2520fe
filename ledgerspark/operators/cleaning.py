"""Bronze to Silver: typing, required-field filtering and first-row deduplication.

The chain per feed is ``conform -> complete_rows -> keep_first -> project``.
Each step is a lazy DataFrame transformation; the only shuffle is the one on
the deduplication key.  ``keep_first`` is written as ``row_number() == 1`` so
Catalyst inserts a partial ``WindowGroupLimit`` *before* the exchange: every
map task forwards at most one row per key, which keeps a hot key (one line
item can hold a large share of all rows) from flooding a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import parse_amount, parse_date, parse_year, strip_text
from ledgerspark.plans.specs import ORDER_COLUMN, PARITY, FeedSpec

COMPLETE = "_complete"


def conform(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add the typed columns of ``spec`` next to the raw ones.

    Raw columns stay available (Catalyst prunes the unused ones), so callers
    can report on the original text of rejected rows.  A ``_complete`` flag
    tells whether every required field parsed.
    """
    typed = {
        "date": parse_date(spec.date_source),
        "fiscal_year": parse_year(spec.year_source),
        spec.amount_column: parse_amount(spec.raw_amount),
    }
    for target, source in spec.names:
        typed[target] = strip_text(source)
    df = raw.withColumns(typed)
    return df.withColumn(COMPLETE, _all_present(spec.required))


def _all_present(columns: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_fields(spec: FeedSpec) -> Column:
    """Names of the required fields that are NULL, in declared order."""
    return F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])
    )


def complete_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows whose required fields all parsed (before deduplication)."""
    return conform(raw, spec).where(F.col(COMPLETE))


def keep_first(df: DataFrame, keys: tuple[str, ...] | list[str], order: str = ORDER_COLUMN) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    NULL key values form one group.  ``order`` must be unique for the result
    to be deterministic; raw feeds carry a unique load position for this.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def keep_last(df: DataFrame, keys: tuple[str, ...] | list[str], order: str = ORDER_COLUMN) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` value."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_last", F.row_number().over(w)).where(F.col("_last") == 1).drop("_last")


def clean_feed(raw: DataFrame, spec: FeedSpec, profile: str = PARITY, keep_order: bool = False) -> DataFrame:
    """Silver table of one feed: typed, complete, first row per dedup key.

    With ``keep_order`` the raw ``_ingest_order`` of each kept row is carried
    as the last column, for jobs that need to trace a row back to Bronze.
    """
    kept = keep_first(complete_rows(raw, spec), spec.dedup_keys(profile))
    cols = list(spec.silver_columns) + ([ORDER_COLUMN] if keep_order else [])
    return kept.select(*cols)


def row_audit(raw: DataFrame, spec: FeedSpec, profile: str = PARITY) -> DataFrame:
    """Rows in, dropped as incomplete, dropped as duplicate and kept, for one feed.

    Two aggregates are combined instead of one window over all rows: the raw
    counts need no shuffle at all, and the kept count reuses the pre-limited
    deduplication, so neither step sends a hot key's rows to one task.
    """
    conformed = conform(raw, spec)
    counts = conformed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col(COMPLETE)).alias("rows_incomplete"),
        F.lit(0).cast("bigint").alias("rows_out"),
    )
    out = keep_first(conformed.where(F.col(COMPLETE)), spec.dedup_keys(profile)).agg(
        F.lit(0).cast("bigint").alias("rows_in"),
        F.lit(0).cast("bigint").alias("rows_incomplete"),
        F.count(F.lit(1)).alias("rows_out"),
    )
    both = counts.unionByName(out).agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_incomplete").alias("rows_incomplete"),
        F.sum("rows_out").alias("rows_out"),
    )
    return both.select(
        F.lit(spec.name).alias("table_name"),
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("rows_incomplete").cast("bigint").alias("rows_incomplete"),
        (F.col("rows_in") - F.col("rows_incomplete") - F.col("rows_out")).cast("bigint").alias("rows_duplicate"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
    )


def first_rows(raw: DataFrame, spec: FeedSpec, profile: str = PARITY) -> DataFrame:
    """Dedup key (``_k_<column>``) and load position (``kept_order``) of every row that the cleaning keeps."""
    keys = spec.dedup_keys(profile)
    return keep_first(complete_rows(raw, spec), keys).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(ORDER_COLUMN).alias("kept_order"))


def rejected_rows(
    raw: DataFrame, spec: FeedSpec, profile: str = PARITY, raw_columns: bool = False, kept: DataFrame | None = None,
) -> DataFrame:
    """Every raw row the cleaning drops, with the reason.

    ``reason`` is ``incomplete`` (with the NULL required fields listed in
    declared order) or ``duplicate`` (with the load position of the row that
    was kept instead).  Duplicates are found by joining complete rows to the
    kept row of their key; AQE's skew-join handling splits a hot key's
    partition, so a key holding a third of the rows does not stall one task.
    With ``raw_columns`` all raw columns are appended, for a quarantine table.
    ``kept`` takes the :func:`first_rows` where they are stored: their size is
    then known, and if it is small the raw rows meet them without a shuffle.
    """
    keys = list(spec.dedup_keys(profile))
    conformed = conform(raw, spec)
    raw_cols = [c for c in raw.columns if c != ORDER_COLUMN]
    incomplete = conformed.where(~F.col(COMPLETE)).select(
        F.lit(spec.name).alias("table_name"),
        F.col(ORDER_COLUMN).alias(ORDER_COLUMN),
        F.lit("incomplete").alias("reason"),
        missing_fields(spec).alias("missing_fields"),
        F.lit(None).cast("bigint").alias("kept_order"),
        F.col(spec.raw_amount).alias("raw_amount"),
        *([F.struct(*raw_cols).alias("_raw")] if raw_columns else []),
    )
    complete = conformed.where(F.col(COMPLETE))
    kept = first_rows(raw, spec, profile) if kept is None else kept
    cond = F.lit(True)
    for k in keys:
        cond = cond & complete[k].eqNullSafe(kept[f"_k_{k}"])
    dupes = (
        complete.join(kept, cond, "inner")
        .where(F.col(ORDER_COLUMN) != F.col("kept_order"))
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(ORDER_COLUMN).alias(ORDER_COLUMN),
            F.lit("duplicate").alias("reason"),
            F.array().cast("array<string>").alias("missing_fields"),
            F.col("kept_order"),
            F.col(spec.raw_amount).alias("raw_amount"),
            *([F.struct(*raw_cols).alias("_raw")] if raw_columns else []),
        )
    )
    out = incomplete.unionByName(dupes)
    if raw_columns:
        out = out.select("*", "_raw.*").drop("_raw")
    return out
