"""Several stored tables that change together, or not at all.

The tables of a set lie in folders that are never changed once written.  A
version names one folder per table and is a single row, written last, so readers
see all tables of a load or none of them.  A load that fails leaves files that
no version names.  One writer at a time is assumed.

Layout under the set's folder: ``data/<random>/<table>`` and ``versions``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSIONS = "version bigint, folders map<string, string>"


class TableSet:
    """The stored tables ``schemas`` (name -> schema) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def _current(self) -> tuple[int, dict[str, str]]:
        try:
            rows = self.spark.read.schema(_VERSIONS).parquet(f"{self.root}/versions")
            last = rows.orderBy(F.desc("version")).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return (last.version, last.folders) if last else (0, {})

    def read(self, name: str) -> DataFrame:
        """The table as of now; later versions don't change what was read.  Empty before its first version."""
        schema = self.schemas[name]
        folder = self._current()[1].get(name)
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Replace the given tables at once; the others stay."""
        version, folders = self._current()
        run = f"data/{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.select(*self.schemas[name].fieldNames()).write.parquet(f"{self.root}/{run}/{name}")
        named = folders | {name: f"{run}/{name}" for name in tables}
        self.spark.createDataFrame([(version + 1, named)], _VERSIONS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/versions")
