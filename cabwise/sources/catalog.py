"""Catalog sinks: namespaces and typed tables that are replaced as a whole.

A new state of a table is written to a folder of its own before the table points to it, so
readers find the old rows or the new ones, never none, and a result taken from the table
earlier keeps its rows.  Earlier folders stay, since somebody may still read them.

A namespace is created on first use under the session's shared folder.  Its location
is scoped to the Spark application, so a fresh session never collides with files a
previous session left (a persistent metastore keeps its own locations instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabwise.workspace import fresh_dir, shared_root


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create ``namespace`` if absent (``CREATE DATABASE IF NOT EXISTS``)."""
    app = spark.sparkContext.applicationId
    location = f"{shared_root(spark)}/warehouse/{app}/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def table_name(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def replace_table(df: DataFrame, namespace: str, table: str) -> str:
    """Make ``df``'s rows and schema the whole content of ``namespace.table``; never appends.

    Only a table whose columns change is dropped and created anew.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = table_name(namespace, table)
    path = fresh_dir(spark, f"tables/{namespace}/{table}")
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        if _columns(spark.table(name).schema) == _columns(df.schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return name
