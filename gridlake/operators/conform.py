"""Schema conformance: make a frame match a declared schema exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting each one.

    Missing columns become typed nulls and extra columns are dropped.  The
    casts follow the session's ANSI setting, so an overflow raises rather
    than silently producing null.
    """
    present = {f.name: f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`").cast(f.dataType)
        if f.nullable and not present[f.name].nullable:
            # Declared nullable: relax columns that happen to be non-null here.
            c = F.when(c.isNotNull(), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
