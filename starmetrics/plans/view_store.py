"""Metric view definitions stored by name, and what their dimensions contain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmetrics.plans.metrics import BoundMetricView, Dimension, MetricView
from starmetrics.sources.catalog import TableStore

_SCHEMA = StructType([StructField("definition", StringType())])


def save_view(store: TableStore, name: str, view: MetricView) -> None:
    """Store a definition under a name, in place of any earlier one."""
    store.write_version(f"metric_view_{name}", store.spark.createDataFrame([(view.to_yaml(),)], _SCHEMA).coalesce(1))


def open_view(store: TableStore, name: str) -> MetricView:
    """The definition last stored under a name, by this or any other session."""
    return MetricView.from_yaml(store.newest(f"metric_view_{name}", _SCHEMA).first()["definition"])


def dimension_contents(view: BoundMetricView) -> DataFrame:
    """Labels, number of distinct values and rows without a value of every dimension.

    Source rows are counted by each foreign key (or plain column) before anything is
    joined, so each key column is read once, however many dimensions it leads to.
    """
    by_keys: dict[tuple[str, ...], list[Dimension]] = {}
    for dimension in view.view.dimensions:
        keys = view.source_keys([dimension])
        by_keys.setdefault(tuple(view.tables[view.view.source].columns if keys is None else keys), []).append(dimension)

    def contents(keys: tuple[str, ...], dimensions: list[Dimension]) -> DataFrame:
        lines = view.tables[view.view.source].groupBy(*keys).agg(F.count("*").alias("__lines"))
        values = view.joined(dimensions, lines).select(
            "__lines", *[F.expr(d.expr).alias(f"__v{i}") for i, d in enumerate(dimensions)])
        counts = values.agg(*[count for i in range(len(dimensions)) for count in (
            F.count_distinct(f"__v{i}").alias(f"n{i}"),
            F.coalesce(F.sum(F.when(F.col(f"__v{i}").isNull(), F.col("__lines"))), F.lit(0)).alias(f"nulls{i}"))])
        return counts.select(F.explode(F.array(*[F.struct(
            F.lit(d.name).alias("dimension_name"), F.lit(d.display_name or d.name).alias("display_name"),
            F.array(*map(F.lit, d.synonyms)).cast("array<string>").alias("synonyms"),
            F.col(f"n{i}").alias("distinct_values"), F.col(f"nulls{i}").alias("null_rows"))
            for i, d in enumerate(dimensions)])).alias("d")).select("d.*")

    return reduce(DataFrame.union, [contents(*group) for group in by_keys.items()])
