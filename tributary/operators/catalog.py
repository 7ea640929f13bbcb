"""Tables in the session's catalog, written with SQL inserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tributary.session import materialize, work_dir


class CatalogTable:
    """A named table without partitions, whose files lie under the checkpoint root."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    @classmethod
    def create(cls, spark: SparkSession, name: str, rows: DataFrame) -> CatalogTable:
        """Store ``rows`` as a new table; its name is ``name`` with an ending that no other table has."""
        full = f"{name}_{uuid.uuid4().hex[:12]}"
        rows.write.option("path", work_dir(spark, name)).saveAsTable(full, format="parquet")
        return cls(spark, full)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows. Columns are matched by name, in any order; a missing one is NULL, and one that the table lacks is an error."""
        self.spark.sql(f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows, which may come from the table itself. Columns are matched as in :meth:`append`.

        The new rows are written once, to new files that the table then points to. Until that moment it holds the old rows, whose files stay where they are.
        """
        new, path = f"{self.name}_{uuid.uuid4().hex[:12]}", work_dir(self.spark, "replacing")
        self.spark.sql(f"CREATE TABLE {new} LIKE {self.name} LOCATION '{path}'")
        try:
            self.spark.sql(f"INSERT OVERWRITE {new} BY NAME SELECT * FROM {{rows}}", rows=rows)
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
        finally:
            self.spark.sql(f"DROP TABLE {new}")  # from the catalog alone: the files belong to the path

    def replace(self, rows: DataFrame) -> None:
        """Replace data and schema together; the new table has the name and new files, the old files stay where they are."""
        stored = materialize(self.spark, rows, "replacing")
        self.spark.sql(f"DROP TABLE {self.name}")
        stored.write.option("path", work_dir(self.spark, "replaced")).saveAsTable(self.name, format="parquet")
