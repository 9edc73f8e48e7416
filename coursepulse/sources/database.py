"""Readers for the learning platform's database, via JDBC or a folder of Parquet exports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from coursepulse.schemas import PLATFORM_TABLES
from coursepulse.sources.tables import Tables

# Raw tables widen booleans, integers and floats to 64-bit types.
_WIDENED_TYPES = dict.fromkeys(["boolean", "tinyint", "smallint", "int"], "bigint") | {
    "float": "double"
}


class Database(Protocol):
    def read(self, name: str) -> DataFrame:
        """Return the current rows of a platform table."""


def _declared_types(name: str) -> dict[str, str]:
    return dict(
        column.split() for column in PLATFORM_TABLES.get(name, "id bigint").split(",")
    )


def normalize_types(df: DataFrame, name: str) -> DataFrame:
    """Cast all columns of a platform table to the raw table's types. Booleans become 1 or 0."""
    declared_types = _declared_types(name)
    target_types = {
        column: declared_types.get(column, _WIDENED_TYPES.get(dtype, dtype))
        for column, dtype in df.dtypes
    }
    return _cast_columns(df, target_types)


def _cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *[f"cast(`{name}` as {dtype}) `{name}`" for name, dtype in target_types.items()]
    )


@dataclass(frozen=True)
class TypedDatabase:
    """Wraps a database to select the columns that jobs read and cast them to the declared types."""

    source: Database

    def read(self, name: str) -> DataFrame:
        return _cast_columns(self.source.read(name), _declared_types(name))


@dataclass(frozen=True)
class ParquetDatabase:
    """Reads tables from Parquet exports, including every column in the files."""

    tables: Tables

    def read(self, name: str) -> DataFrame:
        reader = self.tables.spark.read.option("recursiveFileLookup", True)
        return reader.parquet(
            *[location.literal for location in self.tables.places(name)]
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """Reads each table over parallel JDBC connections, partitioned by ID range.

    `options` are passed unchanged to Spark's JDBC source (`url`, `user`, `password` and so on).
    `table_names` maps the library's table names to the database's where they differ.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(self, name: str) -> DataFrame:
        table = self.table_names.get(name, name)
        bounds_query = (
            f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table}) id_range"
        )
        min_id, max_id = self._reader(bounds_query).load().first()
        if min_id is None:
            return self._reader(table).load()
        return self._reader(table).load(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
        )

    def _reader(self, table: str) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .option("dbtable", table)
        )
