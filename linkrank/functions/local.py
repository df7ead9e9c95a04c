"""Small tables the driver already holds, as local relations.

Per-run parameters, graph maps and the like are a handful of rows known on the
driver.  As an inline ``VALUES`` table they become a ``LocalTableScan``: no
Python worker runs and no Spark job starts, so broadcasting them into every
step of an iterative job costs almost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType, _parse_datatype_string


def _literal(value, data_type) -> str:
    sql_type = data_type.simpleString()
    if value is None:
        text = "NULL"
    elif isinstance(value, bool) or isinstance(data_type, BooleanType):
        text = "TRUE" if value else "FALSE"
    elif isinstance(value, int):
        text = str(value)
    elif isinstance(value, float):
        text = f"'{value}'" if math.isnan(value) or math.isinf(value) else f"{value!r}D"
    elif isinstance(value, str):
        text = f"X'{value.encode('utf-8').hex()}'"
    else:
        raise TypeError(f"no literal form for {type(value).__name__}")
    return f"CAST({text} AS {sql_type})"


def small_table(spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in ``schema`` order), planned as a local relation."""
    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    names = ", ".join(f"`{f.name}`" for f in st.fields)
    values = rows or [tuple(None for _ in st.fields)]
    body = ", ".join(
        "(" + ", ".join(_literal(v, f.dataType) for v, f in zip(row, st.fields, strict=True)) + ")"
        for row in values
    )
    table = spark.sql(f"SELECT * FROM VALUES {body} AS t({names})")
    return table if rows else table.where("FALSE")
