"""Reading the records tables straight from the operational database.

The read is split into ``num_partitions`` ranges of ``emp_no`` (or another
integer column) so that many executors pull in parallel; the bounds come from
one aggregate query the database answers from its index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.sources.tables import SCHEMAS

# Column each table is split on when read in parallel.
SPLIT_COLUMNS = {"employees": "emp_no", "salaries": "emp_no", "dept_emp": "emp_no", "titles": "emp_no",
                 "departments": None, "audit_log": "id"}


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC, split by its split column when it has one,
    and cast to the declared schema (JSON columns arrive as text)."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    split = SPLIT_COLUMNS.get(table)
    if split is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        bounds = spark.read.jdbc(
            url, f"(SELECT min({split}) AS lo, max({split}) AS hi FROM {table}) b", properties=props
        ).first()
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(url, table, column=split, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                                 properties=props)
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])
