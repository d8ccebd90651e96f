"""Data-quality checks. Every check returns a DataFrame; one-row results are built from
scalar subqueries over ``spark.range(1)``, so no check collects data or joins two
aggregates through a cartesian product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructType

from starmart.functions.measures import per_100
from starmart.functions.text import CLOCK_PATTERN, parse_year, year_parses
from starmart.session import new_work_dir


def _one_row(df: DataFrame, *cols: Column) -> DataFrame:
    return df.sparkSession.range(1).select(*cols)


def _rows(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- nulls

def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: SQL NULL count and the table's row count, in one pass over the table."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return agg.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"), F.inline(pairs))


def null_percentage(df: DataFrame, table_name: str, only_nulls: bool = True) -> DataFrame:
    """Null count and share per column; by default only columns that have NULLs."""
    counts = null_counts(df, table_name)
    if only_nulls:
        counts = counts.filter(F.col("null_count") > 0)
    return counts.select(
        "table_name",
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        per_100(F.col("null_count"), F.col("row_count")).alias("null_percentage"),
    )


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Null cells as a share of all cells, and the columns with any NULL (sorted)."""
    counts = null_counts(df, table_name)
    ncols = len(df.columns)
    summary = counts.groupBy("table_name").agg(
        F.first("row_count").alias("row_count"),
        F.sum("null_count").alias("null_cells"),
        F.sort_array(F.collect_list(F.when(F.col("null_count") > 0, F.col("column_name")))).alias("affected_columns"),
    )
    cells = (F.col("row_count") * ncols).cast("bigint")
    return summary.select(
        "table_name",
        cells.alias("cells"),
        F.col("null_cells").cast("bigint").alias("null_cells"),
        F.coalesce(per_100(F.col("null_cells"), cells), F.lit(0.0)).alias("null_cell_percentage"),
        "affected_columns",
    )


def co_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every one of ``cols`` is NULL, and their share."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(cond).alias("both_missing"))
    return agg.select(
        F.col("total").cast("bigint"),
        F.col("both_missing").cast("bigint"),
        per_100(F.col("both_missing"), F.col("total")).alias("both_missing_percentage"),
    )


def missing_by_group(df: DataFrame, col: str, by: str) -> DataFrame:
    """Missing values of ``col`` per non-NULL value of ``by``."""
    agg = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count_if(F.col(col).isNull()).alias("missing"), F.count(F.lit(1)).alias("total")
    )
    return agg.select(
        F.lit(by).alias("grouping"),
        F.col(by).cast("string").alias("group_value"),
        F.col("missing").cast("bigint"),
        F.col("total").cast("bigint"),
        per_100(F.col("missing"), F.col("total")).alias("missing_percentage"),
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Distinct combinations of NULL columns (in table order) with their row counts."""
    pattern = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in df.columns]))
    counts = df.select(pattern.alias("null_columns")).groupBy("null_columns").agg(F.count(F.lit(1)).alias("rows"))
    total = _rows(df)
    return counts.select("null_columns", F.col("rows").cast("bigint"), per_100(F.col("rows"), total).alias("row_percentage"))


# ---------------------------------------------------------------- whole rows

def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes, ``_a`` and ``_b``, that stand for a whole row: equal for equal rows (NULLs equal NULLs),
    and together different for others but for a chance of 1 in 2**128."""
    values = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        # a hash passes over NULLs and the borders of lists
        values += [c.isNull(), F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if isinstance(f.dataType, (ArrayType, StructType)) else c]
    return [F.xxhash64(F.lit(name), *values).alias(name) for name in ("_a", "_b")]


def missing_rows(table: DataFrame, other: DataFrame, groups: int = 4096) -> DataFrame:
    """The rows of ``table``, repeats counted, that ``other`` lacks; both have the same columns.

    Rows fall into groups by their digest, and only groups whose sums differ between the tables are compared
    row by row. Equal tables are so compared without moving their rows."""
    group = F.pmod(row_digest(table)[0], F.lit(groups)).alias("_group")

    def sums(df: DataFrame, sign: int) -> DataFrame:
        halves = [half for h in ("_a", "_b") for half in (F.col(h).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
        return df.select(*row_digest(df)).select(
            F.pmod("_a", F.lit(groups)).alias("_group"), F.lit(sign).alias("_0"), *[(half * sign).alias(f"_{i}") for i, half in enumerate(halves, 1)])

    totals = sums(table, 1).unionByName(sums(other, -1)).groupBy("_group").agg(*[F.sum(f"_{i}").alias(f"_{i}") for i in range(5)])
    differing = F.broadcast(totals.where(" OR ".join(f"_{i} <> 0" for i in range(5))).select("_group"))  # at most one row per group
    mine, others = [df.select("*", group).join(differing, "_group", "left_semi").select(*[f"`{c}`" for c in table.columns]) for df in (table, other)]
    return mine.exceptAll(others)


# ---------------------------------------------------------------- duplicates

def check_duplicates(df: DataFrame, table_name: str, key_columns: list[str] | None = None) -> DataFrame:
    """Rows beyond the first per key (all columns when no key is given); NULLs equal NULLs."""
    keys = key_columns or df.columns
    rows = _rows(df)
    picked = df.select(*[F.col(f"`{c}`") for c in keys])
    # whole rows are counted by their digests, which take a fraction of the memory
    distinct_keys = _rows((picked if len(keys) == 1 else picked.select(*row_digest(picked))).distinct())
    dups = (rows - distinct_keys).cast("bigint")
    return _one_row(
        df,
        F.lit(table_name).alias("table_name"),
        rows.cast("bigint").alias("row_count"),
        dups.alias("duplicates"),
        F.coalesce(per_100(dups, rows), F.lit(0.0)).alias("duplicate_percentage"),
    )


# ---------------------------------------------------------------- distributions

def numeric_distribution(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Count, min, max, mean, exact median and sample standard deviation, NULLs ignored.

    The exact median keeps a value-to-count map per partition, so it suits the bounded
    vocabularies of these columns (months, counts, whole-year ages)."""
    c = F.col(column).cast("double")
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.count(c).alias("non_null"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.avg(c).alias("mean"),
        F.median(c).alias("median"),
        F.stddev_samp(c).alias("stddev"),
    )


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def top_values_per_column(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """Per column: distinct non-NULL count and the ``k`` most frequent values (ties by value).

    Values are unpivoted and counted with partial aggregation; the ranking window keeps only
    ``k`` rows per column and per partition before its shuffle (window group limit)."""
    longf = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])))
    counts = longf.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("value_count"), F.asc("value"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return top.join(distinct, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", F.col("value_count").cast("bigint"), F.col("distinct_count").cast("bigint")
    )


# ---------------------------------------------------------------- integrity

def referential_integrity(parent: DataFrame, child: DataFrame, key: str, child_name: str, samples: int = 5) -> DataFrame:
    """Distinct parent and child keys, orphan keys and rows, and the smallest orphan keys."""
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_key.join(parent_keys, key, "left_anti")
    sample = orphans.select(key).orderBy(key).limit(samples).select(F.sort_array(F.collect_list(key))).scalar()
    return _one_row(
        child,
        F.lit(child_name).alias("child_table"),
        _rows(parent_keys).cast("bigint").alias("parent_keys"),
        _rows(per_key).cast("bigint").alias("child_keys"),
        _rows(orphans).cast("bigint").alias("orphan_keys"),
        orphans.select(F.coalesce(F.sum("_rows"), F.lit(0))).scalar().cast("bigint").alias("orphan_rows"),
        F.coalesce(sample, F.array().cast(ArrayType(child.schema[key].dataType))).alias("sample_orphans"),
    )


def check_year_range(df: DataFrame, table_name: str, column: str = "year", lo: int = 2001, hi: int = 2023) -> DataFrame:
    """Parsed years outside the window, unparseable values and NULLs."""
    y = parse_year(F.col(column))
    ok = year_parses(F.col(column))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(ok & ~F.coalesce(y.between(lo, hi), F.lit(False))).cast("bigint").alias("violations"),
        F.count_if(F.col(column).isNotNull() & ~ok).cast("bigint").alias("unparseable"),
        F.count_if(F.col(column).isNull()).cast("bigint").alias("nulls"),
    )


def check_range(df: DataFrame, column: str, lo, hi) -> Column:
    """Scalar: rows with a non-NULL value outside [lo, hi]."""
    return df.select(F.count_if(~F.col(column).between(lo, hi))).scalar()


def check_dates(df: DataFrame, column: str) -> DataFrame:
    """Verdict on a date column: already a date type, convertible text, or invalid."""
    from pyspark.sql.types import DateType, TimestampType

    is_date = isinstance(df.schema[column].dataType, (DateType, TimestampType))
    text = F.col(column).cast("string")
    good = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    agg = df.agg(
        F.count(F.col(column)).cast("bigint").alias("checked"),
        F.count_if(F.col(column).isNotNull() & ~F.coalesce(good, F.lit(False))).cast("bigint").alias("invalid"),
    )
    verdict = F.lit("date") if is_date else F.when(F.col("invalid") == 0, "convertible").otherwise("invalid")
    return agg.select(verdict.alias("verdict"), "checked", "invalid")


def check_pattern(df: DataFrame, column: str, pattern: str = CLOCK_PATTERN, samples: int = 5) -> DataFrame:
    """Count, distinct count and smallest samples of non-NULL values not matching ``pattern``."""
    bad = df.select(column).where(F.col(column).isNotNull() & ~F.col(column).rlike(pattern))
    distinct_bad = bad.distinct()
    sample = distinct_bad.orderBy(column).limit(samples).select(F.sort_array(F.collect_list(column))).scalar()
    return _one_row(
        df,
        _rows(bad).cast("bigint").alias("bad_count"),
        _rows(distinct_bad).cast("bigint").alias("distinct_bad"),
        F.coalesce(sample, F.array().cast("array<string>")).alias("samples"),
    )


def repair_audit(before: DataFrame, after: DataFrame, col: str, helper: str, unknown: list[str]) -> DataFrame:
    """Rows missing ``col`` before, those with a usable ``helper``, and NULLs left after."""
    usable = F.col(helper).isNotNull() & ~F.col(helper).isin(list(unknown))
    return _one_row(
        before,
        _rows(before).cast("bigint").alias("rows_before"),
        before.select(F.count_if(F.col(col).isNull())).scalar().cast("bigint").alias("missing_before"),
        before.select(F.count_if(F.col(col).isNull() & usable)).scalar().cast("bigint").alias("with_group"),
        after.select(F.count_if(F.col(col).isNull())).scalar().cast("bigint").alias("missing_after"),
        _rows(after).cast("bigint").alias("rows_after"),
    )


def check_contract(fact: DataFrame, primary_key: str, foreign_keys: list[tuple[str, DataFrame, str, str]], fact_name: str = "fact_table") -> DataFrame:
    """Declared keys as checks: the primary key is non-NULL and unique; every non-NULL
    foreign key value has an equal key in its dimension."""
    pk = fact.select(primary_key)
    pk_viol = (
        pk.select(F.count_if(F.col(primary_key).isNull())).scalar()
        + _rows(pk.where(F.col(primary_key).isNotNull())) - _rows(pk.where(F.col(primary_key).isNotNull()).distinct())
    )
    rows = [_one_row(fact, F.lit("primary").alias("kind"), F.lit(primary_key).alias("column_name"), F.lit(fact_name).alias("referenced_table"), pk_viol.cast("bigint").alias("violations"))]
    for column, dim, dim_name, dim_key in foreign_keys:
        keys = dim.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull()).distinct()
        orphans = fact.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        rows.append(_one_row(fact, F.lit("foreign").alias("kind"), F.lit(column).alias("column_name"), F.lit(dim_name).alias("referenced_table"), _rows(orphans).cast("bigint").alias("violations")))
    return union_all(rows)


def generate_report(df: DataFrame, table_name: str, primary_key: str | None = None, top: int = 5) -> DataFrame:
    """A table's quality report in long form ``(table_name, column_name, metric, value)``:
    row count, NULL counts and shares, duplicate keys and rows, and per column its type,
    distinct count and either numeric statistics or its most frequent values.

    NULLs and numeric statistics come from one wide aggregation; distinct counts and top
    values from one unpivoted count per (column, value), partially aggregated. What is left of that
    count, a few rows per column, is stored, so that the table is counted once."""
    spark = df.sparkSession
    cols = df.columns
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"null{i}"))
        if c in numeric:
            d = col.cast("double")
            aggs += [F.min(d).alias(f"min{i}"), F.max(d).alias(f"max{i}"), F.avg(d).alias(f"mean{i}"),
                     F.percentile_approx(d, 0.5, 10_000).alias(f"med{i}"), F.stddev_samp(d).alias(f"std{i}")]
    path = new_work_dir(spark, "top-values")
    top_values_per_column(df, cols, top).write.parquet(path)
    ranked = spark.read.parquet(path)
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("row_count").alias("metric"), F.col("__rows").cast("string").alias("value"))]
    for i, c in enumerate(cols):
        def entry(metric, value, c=c):
            return F.struct(F.lit(c).alias("column_name"), F.lit(metric).alias("metric"), value.cast("string").alias("value"))
        entries += [
            entry("type", F.lit(types[c])),
            entry("null_count", F.col(f"null{i}")),
            entry("null_percentage", per_100(F.col(f"null{i}"), F.col("__rows"))),
        ]
        if c in numeric:
            # Floating-point sums depend on the order rows are added in, so the mean and the
            # standard deviation are reported to 12 significant digits.
            entries += [entry("min", F.col(f"min{i}")), entry("max", F.col(f"max{i}")),
                        entry("mean", F.when(F.col(f"mean{i}").isNotNull(), F.format_string("%.12g", F.col(f"mean{i}")))),
                        entry("approx_median", F.col(f"med{i}")),
                        entry("stddev", F.when(F.col(f"std{i}").isNotNull(), F.format_string("%.12g", F.col(f"std{i}"))))]
    if primary_key:
        values = ranked.where(F.col("column_name") == primary_key).select(F.coalesce(F.max("distinct_count"), F.lit(0))).scalar()
        wide = wide.withColumn("__keys", values)
        nulls = F.col(f"null{cols.index(primary_key)}")
        entries.append(F.struct(F.lit(primary_key).alias("column_name"), F.lit("duplicate_keys").alias("metric"),
                                (F.col("__rows") - F.col("__keys") - (nulls > 0).cast("int")).cast("string").alias("value")))
    parts = [wide.select(F.inline(F.array(*entries)))]
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    distinct = names.join(ranked.select("column_name", "distinct_count").distinct(), "column_name", "left").select(
        "column_name", F.lit("distinct_count").alias("metric"), F.coalesce(F.col("distinct_count"), F.lit(0)).cast("string").alias("value"))
    parts.append(distinct)
    others = [c for c in cols if c not in numeric]
    if others:
        parts.append(ranked.where(F.col("column_name").isin(others)).select(
            "column_name", F.concat(F.lit("top_"), F.col("rank").cast("string")).alias("metric"),
            F.concat(F.col("value"), F.lit(" ("), F.col("value_count").cast("string"), F.lit(")")).alias("value"),
        ))
    parts.append(check_duplicates(df, table_name).select(
        F.lit(None).cast("string").alias("column_name"), F.lit("duplicate_rows").alias("metric"), F.col("duplicates").cast("string").alias("value")))
    return union_all(parts).select(F.lit(table_name).alias("table_name"), "column_name", "metric", "value")
