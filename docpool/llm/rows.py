"""Arrow helpers shared by the operators that run numpy inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docpool.runtime import fresh_path


def texts(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; null counts as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py() or b""


def append_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with new columns at its end, in place of columns of the same name."""
    taken = {name.lower() for name in columns}
    keep = [i for i, n in enumerate(batch.schema.names) if n.lower() not in taken]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in keep] + list(columns.values()),
        names=[batch.schema.names[i] for i in keep] + list(columns),
    )


def map_arrow(
    df: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    new: dict[str, str],
) -> DataFrame:
    """Run ``task`` on each partition; it keeps all columns and appends those of ``new``."""
    taken = {name.lower() for name in new}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    added = [T.StructField(n, T._parse_datatype_string(kind)) for n, kind in new.items()]
    return df.mapInArrow(task, T.StructType(kept + added))


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def replace_column(df: DataFrame, name: str, value) -> DataFrame:
    """``df`` with ``name`` last, in place of any column that differs only in case."""
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != name.lower()]
    return df.select(*kept, value.alias(name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a compressed table into the shared work folder and read back.

    Serves as a lineage cut for wide rows such as texts.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
