"""Isolated scratch storage for queries that write data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from airtally.scratch import new_scratch_path
from airtally.sources.tables import create_database


class Sandbox:
    """A unique scratch directory and database under the shared checkpoint directory.

    Neither is deleted when the query returns, because the result DataFrame reads from them lazily.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_scratch_path(spark)
        self._database = f"airtally_{uuid.uuid4().hex}"
        create_database(spark, self._database, self.path("tables"))

    def path(self, name: str) -> str:
        """Return the path of a directory in the sandbox."""
        return f"{self._folder}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the sandbox."""
        return f"{self._database}.{name}"
