"""Helpers the text operators share: whole-batch columns computed in Python, and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tidewatch.session import new_run_dir, shuffles_removed


def read_table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can reach, so nothing is
    computed twice and a lost executor costs no more than its own tasks. The shuffles
    behind the table are removed once it is written.
    """
    path = new_run_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_computed(
    df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], dict[str, pa.Array]]
) -> DataFrame:
    """Add (or replace, when the name exists) the columns that ``compute`` returns for each Arrow batch."""
    new = {f.name for f in fields}
    carried = [f for f in df.schema.fields if f.name not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch)
            names = [f.name for f in carried] + [f.name for f in fields]
            yield pa.RecordBatch.from_arrays([made[n] if n in new else batch.column(n) for n in names], names=names)

    return df.mapInArrow(run, StructType(carried + fields))
