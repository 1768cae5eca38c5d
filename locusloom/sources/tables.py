"""Read and write tables. Parquet is the default; any format with an installed connector, such as Delta, works."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from locusloom.sources import folders


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or a folder of Parquet files."""
    return path.rstrip("/").endswith(".parquet") or folders.exists(
        spark, f"{path}/*.parquet"
    )


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a table using its stored schema."""
    if format == "parquet" and folders.exists(spark, f"{path}/_delta_log"):
        raise ValueError(
            f"{path} is a Delta table; read as Parquet it would show superseded rows."
        )
    return spark.read.format(format).load(path)


def write_table(
    df: DataFrame, path: str, format: str = "parquet", partitions: int | None = None
) -> DataFrame:
    """Overwrite the table at ``path``, optionally repartitioned into ``partitions`` files, and read it back."""
    output_df = df.repartition(partitions) if partitions else df
    output_df.write.options(
        overwriteSchema=True, **folders.SUCCESS_MARKER_OPTIONS
    ).save(path, format, "overwrite")
    reader = df.sparkSession.read.format(format)
    return (reader.schema(df.schema) if format == "parquet" else reader).load(path)


def preview(df: DataFrame, n: int = 10) -> None:
    """Print a DataFrame's schema and ``n`` arbitrary rows."""
    df.printSchema()
    df.show(n)


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that writes each update to a new ``version=N`` folder.

    Readers see only committed versions, so a job that fails mid-write leaves the
    table unchanged. Old versions are retained until the table's owner expires them.
    """

    spark: SparkSession
    path: str
    schema: str

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order, optionally only those below ``before``."""
        committed_versions = (
            int(path.rpartition("=")[2])
            for path in folders.list_committed_dirs(self.spark, self._folder("*"))
        )
        return sorted(
            version
            for version in committed_versions
            if before is None or version < before
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below ``before``. Return an empty DataFrame if there is none."""
        return self._read(self.versions(before)[-1:])

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read the union of all versions, for incremental tables where each version holds only new rows."""
        return self._read(self.versions(before))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version, by default the next one, and read it back."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        return write_table(df, self._folder(version))

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/version={version}"

    def _read(self, versions: list[int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, versions))
