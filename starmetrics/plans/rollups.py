"""Aggregates of a metric view, stored on first use and read instead of single rows.

Each holds some of the view's dimensions, sums and counts for all measures that
can be merged from parts, and the distinct ids of one column as bitmaps: one row
per combination of values and bucket of 32,768 ids.  Merging bitmaps gives exact
distinct counts for any coarser request, which sums of counts would not.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterable, Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from starmetrics.sources.catalog import TableStore

if TYPE_CHECKING:
    from starmetrics.plans.metrics import BoundMetricView, Dimension

# How a measure is merged from parts: its kind and the column it is about.
Parts = Mapping[str, tuple[str, str | None]]


def _columns(parts: Parts) -> dict[str, Column]:
    """What one source row adds to each stored sum."""
    out = {}
    for kind, column in parts.values():
        if kind == "count":
            out["rows"] = F.lit(1).cast("bigint")
        if kind in ("sum", "mean"):
            out[f"sum_{column}"] = F.col(column)
        if kind == "mean":
            out[f"count_{column}"] = F.col(column).isNotNull().cast("bigint")
    return out


def merged(rows: DataFrame, keys: Iterable[str], parts: Parts, names: Mapping[str, str],
           types: Mapping[str, DataType]) -> DataFrame:
    """Measures by ``keys`` from the rows of a stored aggregate."""
    keys = list(keys)
    if any(kind == "count_distinct" for kind, _ in parts.values()):
        rows = rows.groupBy(*keys, "bucket").agg(
            F.bitmap_count(F.bitmap_or_agg("ids")).alias("ids"), *[F.sum(c).alias(c) for c in _columns(parts)])
    values = {
        "sum": lambda column: F.sum(f"sum_{column}"),
        "count": lambda column: F.coalesce(F.sum("rows"), F.lit(0)),
        "count_distinct": lambda column: F.coalesce(F.sum("ids"), F.lit(0)),
        "mean": lambda column: F.sum(f"sum_{column}").cast("double") / F.nullif(F.sum(f"count_{column}"), F.lit(0)),
    }
    return rows.groupBy(*keys).agg(*[values[kind](column).cast(types[measure]).alias(names[measure])
                                     for measure, (kind, column) in parts.items()])


class Rollups:
    """The stored aggregates of one state of a view's tables.

    ``made_from`` names that state: aggregates of other states are never read.
    ``grains`` lists the dimensions of each aggregate, small ones first.
    """

    def __init__(self, store: TableStore, made_from: Iterable[str], grains: Sequence[Sequence[str]]):
        self.store, self.made_from, self.grains = store, list(made_from), grains
        self._opened: dict[str, tuple[int, DataFrame]] = {}
        self._lock = threading.Lock()

    def smallest(self, view: BoundMetricView, dimensions: Iterable[Dimension], parts: Parts
                 ) -> tuple[DataFrame, dict[str, str]] | None:
        """Rows of the smallest aggregate that answers a request, and its column for each dimension.

        If none that does is stored yet, the first one listed is stored now.
        """
        needed = {d.name for d in dimensions}
        mergeable = view.mergeable()
        if not parts.items() <= mergeable.items():
            return None
        fitting = {self._name(view, grain, mergeable): grain for grain in self.grains if needed <= set(grain)}
        if not fitting:
            return None
        with self._lock:
            opened = [name for name in fitting if name in self._opened]
            name = min(opened, key=lambda n: self._opened[n][0]) if opened else next(iter(fitting))
            if name not in self._opened:
                rows = self._stored(name, view, fitting[name], mergeable)
                self._opened[name] = rows.count(), rows
        return self._opened[name][1], {dimension: f"d{i}" for i, dimension in enumerate(fitting[name])}

    def _name(self, view: BoundMetricView, grain: Sequence[str], parts: Parts) -> str:
        about = [self.made_from, [view.view.dimension(d).expr for d in grain], sorted(parts.items())]
        return f"rollup_{hashlib.sha1(repr(about).encode()).hexdigest()[:16]}"

    def _stored(self, name: str, view: BoundMetricView, grain: Sequence[str], parts: Parts) -> DataFrame:
        spark = self.store.spark
        try:
            return spark.read.parquet(self.store.newest_version(name))
        except FileNotFoundError:
            return spark.read.parquet(self.store.write_version(name, aggregate(view, grain, parts)))


def aggregate(view: BoundMetricView, grain: Sequence[str], parts: Parts) -> DataFrame:
    """Sums, counts and bitmaps of ids by the dimensions ``d0, d1, ...`` and bucket of ids.

    The source is first added up by join keys and ids where a joined table is large.
    """
    dimensions = [view.view.dimension(name) for name in grain]
    ids = next((column for kind, column in parts.values() if kind == "count_distinct"), None)
    sums = _columns(parts)
    source = view.tables[view.view.source]
    keys = view.source_keys(dimensions)
    if keys is not None and view.joins_large(dimensions):
        source = source.groupBy(*dict.fromkeys([*keys, *([ids] if ids else [])])).agg(
            *[F.sum(value).alias(name) for name, value in sums.items()])
    else:
        source = source.select("*", *[value.alias(name) for name, value in sums.items()])
    bucket = F.bitmap_bucket_number(ids) if ids else F.lit(None).cast("bigint")
    rows = view.joined(dimensions, source).select(
        *[F.expr(d.expr).alias(f"d{i}") for i, d in enumerate(dimensions)], bucket.alias("bucket"), *sums,
        *([F.bitmap_bit_position(ids).alias("ids")] if ids else []))
    return rows.groupBy(*[f"d{i}" for i in range(len(dimensions))], "bucket").agg(
        *[F.sum(name).alias(name) for name in sums], *([F.bitmap_construct_agg("ids").alias("ids")] if ids else []))


def mergeable_ids(kind: DataType) -> bool:
    """Whether values of a column can be held in bitmaps."""
    return isinstance(kind, IntegralType)
