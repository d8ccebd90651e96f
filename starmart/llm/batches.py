"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from starmart.session import new_work_dir


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL string."""
    return to_arrow_schema(_parse_datatype_string(ddl))


def record_batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """A batch from one sequence or Arrow array per field."""
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_arrow(df: DataFrame, make: Callable[[pa.RecordBatch], Iterable], schema: str) -> DataFrame:
    """Run ``make`` on each Arrow batch of ``df``.

    ``make`` returns one sequence per column of ``schema`` (a DDL string), all of one length.
    """
    kind = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield record_batch(kind, make(batch))

    return df.mapInArrow(run, schema)


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs no more than the tasks that read the files.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The rows of ``docs`` as a struct ``row`` beside further columns, whose names then can't clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[value.alias(name) for name, value in columns.items()])


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The strings of a column, NULL as the empty string."""
    return [t or "" for t in batch.column(column).to_pylist()]
