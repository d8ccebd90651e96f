"""CSV extracts as the warehouse receives them: a few preamble lines, then a header in
source spelling, then records.

Each file has its own header, so columns may stand in another order or be absent in some. The
records are read by Spark's CSV source as all-string columns, and preamble and header lines are
dropped by requiring the key column to be a whole number. Quotes inside quoted values are doubled.
NULL (nothing between two commas) and empty text (a pair of quotes) stay apart.
"""

from __future__ import annotations

import csv
import io
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart import constants as C
from starmart.functions.text import normalize_header
from starmart.sources.sinks import CSV


def clean_column_names(names: list[str]) -> list[str]:
    """Strip header names and turn inner line breaks into spaces."""
    return [n.strip().replace("\r\n", " ").replace("\n", " ") for n in names]


def normalize_names(names: list[str], aliases: dict[str, str] | None = None) -> list[str]:
    """Normalised snake-case names, with alternate spellings mapped to their column."""
    aliases = C.HEADER_ALIASES if aliases is None else aliases
    out = []
    for n in names:
        key = normalize_header(n)
        out.append(aliases.get(key, key))
    return out


def read_header(spark: SparkSession, file: str, skip_rows: int = 4, max_lines: int = 64) -> list[str]:
    """Normalised header names of one file, after ``skip_rows`` preamble lines.

    Only the first ``skip_rows + max_lines`` lines are read; the header may contain quoted fields
    with line breaks.
    """
    head = spark.read.text(file).limit(skip_rows + max_lines).collect()
    text = "\n".join(r.value for r in head[skip_rows:])
    return normalize_names(clean_column_names(next(csv.reader(io.StringIO(text)))))


def conform(names: list[str], required: list[str], optional: list[str] = ()) -> list[str]:
    """Check that required columns exist; return the wanted columns that are present."""
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return [c for c in list(required) + list(optional) if c in names]


def read_csv(spark: SparkSession, paths: str | list[str], schema: StructType, multiline: bool = True, header: bool = True) -> DataFrame:
    """CSV files with exactly the columns of ``schema``, in that order; a ``header`` must agree with it.

    Spark's reader takes quoted empty text for whatever ``emptyValue`` says. That is a mark drawn anew
    for each read, which no file can hold, so empty text can be told from NULL. With ``multiline``,
    values may hold line breaks, but a file is read by one task.
    """
    mark = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**CSV).option("header", header).option("emptyValue", mark)
    rows = reader.option("enforceSchema", not header).option("multiLine", multiline).option("mode", "PERMISSIVE").csv(paths)
    return rows.select(*[F.when(F.col(f"`{f.name}`") == mark, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
                         if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in schema])


def read_extract(
    spark: SparkSession,
    path: str,
    types: dict[str, str],
    key: str = "crash_id",
    skip_rows: int = 4,
    columns: list[str] | None = None,
    optional: list[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read preamble CSV extracts into typed, normalised columns.

    ``types`` gives the target type of each non-string column (``try_cast``, so junk
    becomes NULL). A column of ``columns`` that a file lacks is an error, unless it is one of
    ``optional``; then it is NULL there. Rows whose ``key`` is not a whole number are preamble or
    header lines and are dropped. Without ``multiline``, values can't hold line breaks, but large
    files are split among tasks.
    """
    files = sorted(spark.read.text(path).inputFiles())
    if not files:
        raise FileNotFoundError(path)
    by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:  # one short job per file, side by side
        for file, names in zip(files, pool.map(lambda f: tuple(read_header(spark, f, skip_rows)), files)):
            by_header.setdefault(names, []).append(file)
    wanted = columns or list(dict.fromkeys(n for names in by_header for n in names))
    parts = []
    for names, group in by_header.items():
        present = conform(list(names), [c for c in wanted if columns and c not in optional], wanted)
        raw = read_csv(spark, group, StructType([StructField(n, StringType(), True) for n in names]), multiline, header=False)
        values = {c: F.col(c) if c in present else F.lit(None).cast("string") for c in wanted}
        parts.append(raw.filter(F.col(key).rlike(r"^[0-9]+$")).select(
            *[(v.try_cast(types[c]) if c in types else v).alias(c) for c, v in values.items()]))
    return reduce(DataFrame.union, parts)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """A stored table: parquet by default, or headed CSV of the given ``schema``."""
    return spark.read.parquet(path) if fmt == "parquet" else read_csv(spark, path, schema)
