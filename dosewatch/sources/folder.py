"""A folder of named Parquet tables on any file system accessible to Spark."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from dosewatch.schema import SCHEMAS

_SUFFIX = ".parquet"


class TableSource(Protocol):
    """Maps a table name to a DataFrame, e.g. a `Folder` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Folder:
    """Stores each table as `<name>.parquet`, either a single file or a directory of files."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}{_SUFFIX}"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, applying its declared schema if it has one."""
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.table_path(name))

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.table_path(name)).exists()

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a new table and read it back. Fails if the table already exists."""
        path = self.table_path(name)
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def table_names(self) -> list[str]:
        return [
            name.removesuffix(_SUFFIX)
            for name in self.entries()
            if name.endswith(_SUFFIX)
        ]

    def register_views(self, database: str | None = None) -> None:
        """Register each table as a temporary view, or as a persistent view in `database`."""
        for name in self.table_names():
            if database is None:
                self[name].createOrReplaceTempView(name)
            else:
                file_system, path = resolve_hadoop_path(
                    self.spark, self.table_path(name)
                )
                relation = f"parquet.`{file_system.makeQualified(path)}`"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {relation}"
                )

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        # Concatenate paths in the JVM: one Py4J call per entry is slow with many stream releases.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())

    def size(self, table: str | None = None) -> int:
        """Return the size in bytes of `table`, or of the whole folder if no table is given."""
        file_system, path = resolve_hadoop_path(
            self.spark, self.table_path(table) if table else self.path
        )
        return file_system.getContentSummary(path).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file. This is atomic on all file systems and object stores."""
        file_system, path = self.child(name)._locate()
        file_system.create(path, False).close()

    def _locate(self):
        return resolve_hadoop_path(self.spark, self.path)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
