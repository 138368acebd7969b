"""Typed reads of raw sources and conformance to declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmetrics.sources.schemas import SOURCE_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's fields by name, in declared order, cast to declared types.

    A missing column is an error: the builders never invent data.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; have {sorted(present)}")
    return df.select(*[_cast(df[f.name], f.dataType).alias(f.name) for f in schema.fields])


def _cast(col: Column, data_type) -> Column:
    return col.cast(data_type)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project source columns under warehouse names: ``{target: source}``."""
    return df.select(*[F.col(source).alias(target) for target, source in mapping.items()])


def load_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw source file or folder and conform it to its declared schema."""
    return conform(spark.read.parquet(path), SOURCE_SCHEMAS[name])


class SourceTables:
    """The seven raw sources of one delivery, read lazily from a folder.

    ``location`` holds one Parquet file or folder per source, named
    ``{prefix}{name}{suffix}`` (by default ``src_customer.parquet`` and so on).
    """

    NAMES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")

    def __init__(self, spark: SparkSession, location: str, prefix: str = "src_",
                 suffix: str = ".parquet"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.prefix = prefix
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}

    def delivery(self, name: str) -> DataFrame:
        """A later delivery of a source, stored beside it as ``{name}_delivery``."""
        return load_source(self.spark, self.path(f"{name}_delivery"), name)

    def path(self, name: str) -> str:
        return f"{self.location}/{self.prefix}{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """The typed source, read once per instance (the plan is reused, not the rows)."""
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source {name!r}; known: {sorted(SOURCE_SCHEMAS)}")
        if name not in self._frames:
            self._frames[name] = load_source(self.spark, self.path(name), name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)
