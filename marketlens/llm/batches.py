"""Running Arrow batch functions on the executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_PACKAGE_FOLDER = str(Path(__file__).resolve().parents[2])


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with this package on the workers' import path.

    Workers on the driver's machine find it where the driver did; on other machines it is
    installed or was sent with ``--py-files``.
    """
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _PACKAGE_FOLDER not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, _PACKAGE_FOLDER]))
    return df.mapInArrow(function, schema)


def with_columns(schema: StructType, **added: str) -> StructType:
    """``schema`` followed by further columns, given as name=type."""
    more = StructType()
    for field in schema.fields:
        more = more.add(field.name, field.dataType, True)
    for name, kind in added.items():
        more = more.add(name, StructType.fromDDL(f"x {kind}")[0].dataType, True)
    return more
