"""Access to a landing zone: one folder (or Parquet file) per landed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatterlake.session import pin_utc
from chatterlake.sources.schemas import COPY_KEY, LANDED


@dataclass(frozen=True)
class Landing:
    """A landing zone. ``layout`` maps a table name to its path below ``root``.

    The default layout is ``<root>/<table>.parquet``; a daily collector that writes one folder per
    table works the same way, since Spark reads a folder of Parquet files like a single file.
    """

    spark: SparkSession
    root: str
    layout: str = "{root}/{table}.parquet"

    def __post_init__(self) -> None:
        pin_utc(self.spark)

    def path(self, table: str) -> str:
        return self.layout.format(root=self.root.rstrip("/"), table=table)

    def stream_source(self, table: str) -> tuple[str, str | None]:
        """(folder, file-name filter) for a file stream over ``table``'s landed files."""
        path = self.path(table)
        folder, _, name = path.rpartition("/")
        # A table is a single file, which a stream finds through its folder, or a folder of files.
        single = [f.rpartition("/")[2] for f in self.read(table).inputFiles()] == [name]
        return (folder, name) if single else (path, None)

    def read(self, table: str) -> DataFrame:
        """The landed rows of ``table``, read with its declared schema."""
        return self.spark.read.schema(LANDED[table]).parquet(self.path(table))

    def records(self, table: str) -> DataFrame:
        """The landed records of ``table``: exact repeated rows (same copy key) count once."""
        df = self.read(table)
        key = COPY_KEY.get(table)
        return df.dropDuplicates(key) if key else df
