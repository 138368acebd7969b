"""Metric views: declare joins, dimensions and measures once, query any grain.

A ``MetricView`` names a source table, the tables joined to it (each under an
alias), dimensions (named row-level expressions) and measures (named
aggregate expressions).  A derived measure refers to other measures with
``MEASURE(`Name`)`` and is evaluated after aggregation, at the same grain, so
ratios are never averaged from finer results.

``view.bind(tables).query(dimensions, measures, where, order_by, limit)``
composes one lazy DataFrame:

1. resolve the requested names (field names, then display names, then
   synonyms, ignoring case and surrounding spaces);
2. join only the tables the used expressions refer to (left, many-to-one);
   each joined table is packed into one struct column named after its alias,
   so ``dim_customer.region`` resolves to that table while bare names reach
   only the source;
3. project the used dimensions, filter, and aggregate every base measure in a
   single ``groupBy().agg()``;
4. evaluate derived measures on the aggregated columns, then sort, limit,
   label and optionally format.

Expressions are Spark SQL; nothing here parses SQL beyond finding
``MEASURE(...)`` references and ``alias.`` prefixes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starmetrics.functions.formats import Format, format_measure
from starmetrics.plans.rollups import Parts, Rollups, merged, mergeable_ids

_MEASURE_REF = re.compile(r"MEASURE\(\s*`([^`]+)`\s*\)", re.IGNORECASE)
_BACKTICKED = re.compile(r"`([^`]+)`")
_IDENT = re.compile(r"^\s*[A-Za-z_]\w*\s*$")
# Join conditions and aggregate forms that eager aggregation can rewrite.
_SIMPLE_ON = re.compile(r"^\s*(\w+)\.(\w+)\s*=\s*(\w+)\.(\w+)\s*$")
_DECOMPOSABLE = {
    "sum": re.compile(r"^\s*SUM\(\s*([A-Za-z_]\w*)\s*\)\s*$", re.IGNORECASE),
    "count": re.compile(r"^\s*COUNT\(\s*(?:1|\*)\s*\)\s*$", re.IGNORECASE),
    "count_distinct": re.compile(r"^\s*COUNT\(\s*DISTINCT\s+([A-Za-z_]\w*)\s*\)\s*$",
                                 re.IGNORECASE),
    "mean": re.compile(r"^\s*CAST\(\s*SUM\(\s*([A-Za-z_]\w*)\s*\)\s+AS\s+DOUBLE\s*\)\s*/\s*"
                       r"NULLIF\(\s*COUNT\(\s*\1\s*\)\s*,\s*0\s*\)\s*$", re.IGNORECASE),
}


class MetricViewError(ValueError):
    """An unknown, ambiguous or cyclic field in a metric view or query."""


def snake_case(name: str) -> str:
    """Lower-case a field name with underscores for spaces: ``Ship Year`` -> ``ship_year``."""
    return re.sub(r"\s+", "_", name.strip()).lower()


@dataclass(frozen=True)
class Join:
    name: str
    source: str
    on: str


@dataclass(frozen=True)
class Dimension:
    name: str
    expr: str
    synonyms: tuple[str, ...] = ()
    display_name: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class Measure:
    name: str
    expr: str
    synonyms: tuple[str, ...] = ()
    display_name: str | None = None
    format: Format | None = None
    comment: str | None = None

    @property
    def derived(self) -> bool:
        return bool(_MEASURE_REF.search(self.expr))

    @property
    def references(self) -> tuple[str, ...]:
        return tuple(_MEASURE_REF.findall(self.expr))


def _normal(name: str) -> str:
    return " ".join(name.split()).lower()


def _resolve(kind: str, request: str, fields: Sequence[Dimension] | Sequence[Measure]):
    wanted = _normal(request)
    tiers = (
        lambda f: [f.name],
        lambda f: [f.display_name] if f.display_name else [],
        lambda f: list(f.synonyms),
    )
    for tier in tiers:
        hits = [f for f in fields if any(_normal(n) == wanted for n in tier(f))]
        unique = {f.name: f for f in hits}
        if len(unique) == 1:
            return next(iter(unique.values()))
        if len(unique) > 1:
            raise MetricViewError(
                f"ambiguous {kind} {request!r}: matches {sorted(unique)}"
            )
    raise MetricViewError(f"unknown {kind} {request!r}")


@dataclass(frozen=True)
class MetricView:
    """An immutable metric view definition."""

    name: str
    source: str
    joins: tuple[Join, ...] = ()
    dimensions: tuple[Dimension, ...] = ()
    measures: tuple[Measure, ...] = ()
    comment: str | None = None
    version: str = "1.1"

    def __post_init__(self):
        for kind, items in (("dimension", self.dimensions), ("measure", self.measures),
                            ("join", self.joins)):
            names = [_normal(i.name) for i in items]
            if len(names) != len(set(names)):
                raise MetricViewError(f"repeated {kind} names in view {self.name!r}")
        for m in self.measures:
            for ref in m.references:
                self.measure(ref)
        self._check_cycles()

    # -- construction -----------------------------------------------------
    @classmethod
    def from_dict(cls, spec: Mapping[str, Any], name: str | None = None) -> MetricView:
        joins = tuple(
            Join(str(j["name"]), str(j.get("source", j["name"])), str(j.get("on", j.get(True))))
            for j in spec.get("joins") or ()
        )
        dims = tuple(
            Dimension(
                name=str(d["name"]),
                expr=str(d["expr"]),
                synonyms=tuple(str(s) for s in d.get("synonyms") or ()),
                display_name=d.get("display_name"),
                comment=d.get("comment"),
            )
            for d in spec.get("dimensions") or ()
        )
        measures = tuple(
            Measure(
                name=str(m["name"]),
                expr=str(m["expr"]),
                synonyms=tuple(str(s) for s in m.get("synonyms") or ()),
                display_name=m.get("display_name"),
                format=Format.from_spec(m.get("format")),
                comment=m.get("comment"),
            )
            for m in spec.get("measures") or ()
        )
        return cls(
            name=name or str(spec.get("name", spec["source"])),
            source=str(spec["source"]),
            joins=joins,
            dimensions=dims,
            measures=measures,
            comment=spec.get("comment"),
            version=str(spec.get("version", "1.1")),
        )

    @classmethod
    def from_yaml(cls, text: str, name: str | None = None) -> MetricView:
        """Read a YAML definition (``version, source, joins, dimensions, measures``).

        YAML 1.1 reads the bare key ``on`` as boolean true and ``1.1`` as a
        float; both are normalized.
        """
        import yaml

        return cls.from_dict(yaml.safe_load(text), name=name)

    def fields(self) -> list[dict[str, Any]]:
        """The declared dimensions and measures with their metadata, for catalogs and tools."""
        out = []
        for kind, items in (("dimension", self.dimensions), ("measure", self.measures)):
            for f in items:
                out.append({"kind": kind, "name": f.name, "expr": f.expr,
                            **{k: v for k, v in _metadata(f).items() if k != "field"}})
        return out

    def to_dict(self) -> dict[str, Any]:
        """The definition as plain data, in the shape ``from_dict`` reads."""

        def fmt(f: Format | None):
            if f is None:
                return None
            places: dict[str, Any] = {"type": f.decimal_places}
            if f.decimal_places != "all":
                places["places"] = f.places
            out: dict[str, Any] = {"type": f.type, "decimal_places": places,
                                   "hide_group_separator": f.hide_group_separator}
            if f.currency_code:
                out["currency_code"] = f.currency_code
            if f.scaled:
                out["scaled"] = True
            return out

        def field_dict(f, extra):
            d: dict[str, Any] = {"name": f.name, "expr": f.expr}
            if f.display_name:
                d["display_name"] = f.display_name
            d.update(extra)
            if f.synonyms:
                d["synonyms"] = list(f.synonyms)
            if f.comment:
                d["comment"] = f.comment
            return d

        spec: dict[str, Any] = {"version": self.version, "name": self.name, "source": self.source}
        if self.comment:
            spec["comment"] = self.comment
        spec["joins"] = [{"name": j.name, "source": j.source, "on": j.on} for j in self.joins]
        spec["dimensions"] = [field_dict(d, {}) for d in self.dimensions]
        spec["measures"] = [field_dict(m, {"format": fmt(m.format)} if m.format else {})
                            for m in self.measures]
        return spec

    def to_yaml(self) -> str:
        """The definition as YAML text (``version`` and ``on`` quoted so they survive)."""
        import yaml

        spec = self.to_dict()
        spec["version"] = str(spec["version"])
        return yaml.safe_dump(spec, sort_keys=False, allow_unicode=True)

    def with_dimensions(self, *dims: Dimension) -> MetricView:
        return replace(self, dimensions=self.dimensions + tuple(dims))

    def with_measures(self, *measures: Measure) -> MetricView:
        return replace(self, measures=self.measures + tuple(measures))

    # -- lookups ----------------------------------------------------------
    def dimension(self, request: str) -> Dimension:
        return _resolve("dimension", request, self.dimensions)

    def measure(self, request: str) -> Measure:
        return _resolve("measure", request, self.measures)

    def _check_cycles(self) -> None:
        state: dict[str, int] = {}

        def visit(m: Measure, path: tuple[str, ...]):
            mark = state.get(m.name)
            if mark == 1:
                raise MetricViewError(f"cyclic measure {m.name!r}: {' -> '.join(path)}")
            if mark == 2:
                return
            state[m.name] = 1
            for ref in m.references:
                visit(self.measure(ref), (*path, ref))
            state[m.name] = 2

        for m in self.measures:
            visit(m, (m.name,))

    def base_measures(self, measures: Iterable[Measure]) -> list[Measure]:
        """The aggregate measures the given measures need, in view order."""
        needed: dict[str, Measure] = {}

        def collect(m: Measure):
            if m.derived:
                for ref in m.references:
                    collect(self.measure(ref))
            else:
                needed[m.name] = m

        for m in measures:
            collect(m)
        return [m for m in self.measures if m.name in needed]

    def bind(self, tables: Mapping[str, DataFrame], ordered_by: str | None = None,
             large: Iterable[str] = (), rollups: Rollups | None = None) -> BoundMetricView:
        """Attach DataFrames to the source and joined table names."""
        missing = [t for t in {self.source, *(j.source for j in self.joins)} if t not in tables]
        if missing:
            raise MetricViewError(f"view {self.name!r} needs tables {sorted(missing)}")
        return BoundMetricView(self, dict(tables), ordered_by, frozenset(large), rollups)


@dataclass(frozen=True)
class Selected:
    field: Dimension | Measure
    label: str


@dataclass
class BoundMetricView:
    view: MetricView
    tables: dict[str, DataFrame] = field(default_factory=dict)
    ordered_by: str | None = None  # source column whose order the stored rows follow
    large: frozenset[str] = frozenset()  # joined tables that are too many rows to broadcast
    rollups: Rollups | None = None  # stored aggregates that may answer a request

    # -- joins ------------------------------------------------------------
    def _aliases_in(self, texts: Iterable[str]) -> set[str]:
        used = set()
        for join in self.view.joins:
            pattern = re.compile(r"(?<![\w`.])`?" + re.escape(join.name) + r"`?\s*\.")
            if any(pattern.search(t) for t in texts):
                used.add(join.name)
        # A join's condition may go through other joined tables.
        conditions = [join.on for join in self.view.joins if join.name in used]
        return used if set(texts) >= set(conditions) else self._aliases_in([*texts, *conditions])

    def _joined(self, aliases: set[str], source: DataFrame | None = None,
                first: Iterable[str] = ()) -> DataFrame:
        """The source with the joins in use; ``first`` names those that filters need.

        Large tables come next, while rows are narrow.  A table with several roles, such as a
        calendar, comes last: it is broadcast, and its columns then travel through no shuffle.
        """
        frame = (self.tables[self.view.source] if source is None else source).alias("source")
        early = self._aliases_in(first)
        free = all(self._aliases_in([j.on]) <= {j.name} for j in self.view.joins)
        roles = Counter(j.source for j in self.view.joins)
        for join in sorted(self.view.joins, key=lambda j: (
                j.name not in early, free and j.source not in self.large, free and roles[j.source] > 1)):
            if join.name not in aliases:
                continue
            dim = self.tables[join.source]
            packed = dim.select(F.struct(*[F.col(f"`{c}`") for c in dim.columns]).alias(join.name))
            frame = frame.join(packed, F.expr(join.on), "left")
        return frame

    # -- public API -------------------------------------------------------
    def rows(self, dimensions: Sequence[str | tuple[str, str]] | None = None,
             columns: Sequence[str] = (), labels: str = "snake") -> DataFrame:
        """The joined rows with the chosen dimensions (default all) plus source columns."""
        chosen = self._select(dimensions if dimensions is not None
                              else [d.name for d in self.view.dimensions],
                              "dimension", labels)
        frame = self._joined(self._aliases_in([s.field.expr for s in chosen]))
        return frame.select(*[F.expr(s.field.expr).alias(s.label) for s in chosen],
                            *[F.col(f"source.`{c}`").alias(c) for c in columns])

    def register(self, view_name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Expose the joined rows (all dimensions, labelled by field name) as a temp view.

        SQL users can then group by the dimension names; measures stay
        available through ``query``.
        """
        rows = self.rows(columns=columns, labels="name")
        rows.createOrReplaceTempView(view_name)
        return rows

    def query(
        self,
        dimensions: Sequence[str | tuple[str, str]] = (),
        measures: Sequence[str | tuple[str, str]] = (),
        where: str | Mapping[str, Any] | None = None,
        order_by: Sequence[str | tuple[str, str]] = (),
        limit: int | None = None,
        labels: str = "snake",
        display_names: bool = False,
        formatted: bool = False,
        ratio_type: str = "double",
        pre_aggregate: bool | None = None,
    ) -> DataFrame:
        """Evaluate ``measures`` grouped by ``dimensions``.

        Items are field names, display names or synonyms, optionally paired
        with an output alias.  ``where`` is a Spark SQL predicate over
        backticked dimension names, or a mapping of dimension name to value.
        ``order_by`` items are output labels, optionally with ``asc``/``desc``.
        ``ratio_type="double"`` evaluates derived measures on doubles;
        ``"exact"`` keeps Spark's decimal arithmetic.  ``pre_aggregate``
        aggregates the source to the grain of the join keys before joining
        (see ``_pre_aggregated``) when the measures allow it; results are the
        same.  By default it does so before joins with ``large`` tables if their
        keys are all that is left to group by.  A filter on the table that the
        rows' stored order refers to becomes a range of that order, so that other
        rows are not read.  A request that a stored aggregate answers reads no
        source rows, unless ``pre_aggregate`` is given.
        """
        dims = self._select(dimensions, "dimension", labels, display_names)
        meas = self._select(measures, "measure", labels, display_names)
        filters, filter_dims = self._filters(where)
        bases = self.view.base_measures([s.field for s in meas])
        texts = ([s.field.expr for s in dims] + [d.expr for d in filter_dims]
                 + [m.expr for m in bases])
        aliases = self._aliases_in(texts)
        internal = {m.name: f"__m{i}" for i, m in enumerate(self.view.measures)}
        parts = self._parts(bases) if self.rollups and bases and pre_aggregate is None else None
        rollup = parts and self.rollups.smallest(self, [*(s.field for s in dims), *filter_dims], parts)
        if rollup:
            frame, column_of = rollup
        else:
            column_of = {d.name: d.expr for d in self.view.dimensions}
            plan = self._decompose(bases, aliases, dims, filter_dims) if pre_aggregate is not False else None
            if plan is not None and pre_aggregate is None and not self._only_large_keys(plan[0], aliases):
                plan = None
            source = self._in_range(where)
            if plan is not None:
                source, aggs = self._pre_aggregated(source, plan, bases, internal)
            else:
                aggs = [F.expr(m.expr).alias(internal[m.name]) for m in bases]
            frame = self._joined(aliases, source, [d.expr for d in filter_dims])

        dim_cols = {f"__d{i}": F.expr(column_of[s.field.name]) for i, s in enumerate(dims)}
        filter_cols = {self._filter_column(d): F.expr(column_of[d.name]) for d in filter_dims}
        if dim_cols or filter_cols:
            frame = frame.select("*", *[c.alias(n) for n, c in {**dim_cols, **filter_cols}.items()])
        for predicate in filters:
            frame = frame.filter(predicate)

        if rollup:
            result = merged(frame, dim_cols, parts, internal, self._types(bases))
        else:
            grouped = frame.groupBy(*dim_cols.keys())
            result = grouped.agg(*aggs) if aggs else grouped.agg(F.count(F.lit(1)).alias("__n"))

        evaluated = {m.name for m in bases}
        for m in self._derived_order([s.field for s in meas]):
            if m.name in evaluated:
                continue
            result = result.withColumn(internal[m.name], self._derived_expr(m, internal, ratio_type))
            evaluated.add(m.name)

        outputs: list[tuple[str, Column, Selected]] = []
        for i, s in enumerate(dims):
            outputs.append((s.label, F.col(f"__d{i}"), s))
        for s in meas:
            outputs.append((s.label, F.col(internal[s.field.name]), s))
        labelled = result.select(*[col.alias(label, metadata=_metadata(sel.field))
                                   for label, col, sel in outputs])

        if order_by:
            labelled = labelled.orderBy(*[self._sort_key(item) for item in order_by])
        if limit is not None:
            labelled = labelled.limit(limit)
        if formatted:
            schema_types = {f.name: f.dataType for f in labelled.schema.fields}
            cols = []
            for label, _, s in outputs:
                fmt = getattr(s.field, "format", None)
                if isinstance(s.field, Measure) and fmt is not None:
                    cols.append(format_measure(F.col(f"`{label}`"), fmt, schema_types[label])
                                .alias(label))
                else:
                    cols.append(F.col(f"`{label}`"))
            labelled = labelled.select(*cols)
        return labelled

    # -- stored order ---------------------------------------------------------
    def _in_range(self, where) -> DataFrame:
        """The source, limited to the part of its stored order that the filters can leave."""
        source = self.tables[self.view.source]
        join = next((j for j in self.view.joins if self.ordered_by and (on := _SIMPLE_ON.match(j.on))
                     and on.groups()[:3] == ("source", self.ordered_by, j.name)), None)
        if join is None or where is None:
            return source
        key, table = _SIMPLE_ON.match(join.on).group(4), self.tables[join.source]
        for part in [{k: v} for k, v in where.items()] if isinstance(where, Mapping) else [where]:
            predicates, dims = self._filters(part)
            columns = {d.expr.strip().removeprefix(f"{join.name}."): self._filter_column(d) for d in dims}
            if not dims or not set(columns) <= set(table.columns) or any(
                    not d.expr.strip().startswith(f"{join.name}.") for d in dims):
                continue
            values = table.select(key, *[F.col(c).alias(name) for c, name in columns.items()])
            # Rows that match nothing in the table have nulls there; a filter that takes them leaves no range.
            nothing = values.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in values.schema])
            first, last, unmatched = values.union(nothing).where(predicates[0]).agg(
                F.min(key), F.max(key), F.count_if(F.col(key).isNull())).first()
            if not unmatched:
                source = source.where(F.col(self.ordered_by).between(F.lit(first), F.lit(last)))
        return source

    # -- eager aggregation --------------------------------------------------
    def _decompose(self, bases, aliases, dims, filter_dims):
        """How to pre-aggregate the source, or None if a measure or join does not allow it.

        Returns ``(keys, parts)``: the source columns to group by and, per
        base measure, its kind and column.
        """
        fields = [s.field for s in dims] + list(filter_dims)
        keys, parts = self.source_keys(fields, aliases), self._parts(bases)
        if keys is None or parts is None:
            return None
        distinct = [column for kind, column in parts.values() if kind == "count_distinct"]
        return list(dict.fromkeys([*keys, *distinct])), parts

    def _only_large_keys(self, keys: Iterable[str], aliases: set[str]) -> bool:
        """Whether rows grouped by the keys are already dealt out as the joins with large tables need them.

        Any further key would call for one shuffle to add up and another to join, often of hardly fewer rows.
        """
        large = {j.name for j in self.view.joins if j.name in aliases and j.source in self.large}
        return bool(large) and set(keys) <= set(self.source_keys((), large) or ())

    def source_keys(self, dimensions: Iterable[Dimension], aliases: set[str] | None = None) -> list[str] | None:
        """The source columns that decide the dimensions: join keys and the dimensions that are columns.

        None if a join or an expression is not that simple.
        """
        source_cols = set(self.tables[self.view.source].columns)
        aliases = self._aliases_in([d.expr for d in dimensions]) if aliases is None else aliases
        keys: list[str] = []
        for join in self.view.joins:
            if join.name not in aliases:
                continue
            match = _SIMPLE_ON.match(join.on)
            if not match:
                return None
            left, right = match.group(1, 2), match.group(3, 4)
            fact_side = left if left[0] == "source" else right
            dim_side = right if left[0] == "source" else left
            if fact_side[0] != "source" or dim_side[0] != join.name:
                return None
            keys.append(fact_side[1])
        for d in dimensions:
            if _IDENT.match(d.expr) and d.expr in source_cols:
                keys.append(d.expr)
            elif not any(d.expr.strip().startswith(f"{a}.") for a in aliases):
                return None
        return list(dict.fromkeys(keys))

    def _parts(self, measures: Iterable[Measure]) -> Parts | None:
        """How each measure is merged from parts: its kind and column; None if one can't be."""
        source_cols = set(self.tables[self.view.source].columns)
        parts = {}
        for m in measures:
            found = next(((kind, match) for kind, pattern in _DECOMPOSABLE.items() if (match := pattern.match(m.expr))), None)
            column = found[1].group(1) if found and found[1].groups() else None
            if found is None or column is not None and column not in source_cols:
                return None
            parts[m.name] = (found[0], column)
        return parts

    # -- stored aggregates ----------------------------------------------------
    def mergeable(self) -> Parts:
        """All measures that stored aggregates hold; distinct values of one column of whole numbers."""
        schema, out, ids = self.tables[self.view.source].schema, {}, None
        for m in self.view.measures:
            for name, (kind, column) in (self._parts([m]) or {}).items():
                if kind == "count_distinct":
                    if not mergeable_ids(schema[column].dataType) or ids not in (None, column):
                        continue
                    ids = column
                out[name] = (kind, column)
        return out

    def joined(self, dimensions: Iterable[Dimension], source: DataFrame) -> DataFrame:
        """Rows that hold the source's columns, with the tables joined that the dimensions need."""
        return self._joined(self._aliases_in([d.expr for d in dimensions]), source)

    def joins_large(self, dimensions: Iterable[Dimension]) -> bool:
        used = self._aliases_in([d.expr for d in dimensions])
        return any(j.name in used and j.source in self.large for j in self.view.joins)

    def _types(self, measures: Sequence[Measure]) -> dict[str, DataType]:
        """Types of the measures as the source rows give them."""
        fields = self.tables[self.view.source].agg(*[F.expr(m.expr) for m in measures]).schema.fields
        return {m.name: f.dataType for m, f in zip(measures, fields)}

    def _pre_aggregated(self, source, plan, bases, internal):
        """The source grouped by the plan's keys, and the final aggregates over it."""
        keys, parts = plan
        partial, final = [], []
        types = self._types(bases) if bases else {}
        for m in bases:
            kind, column = parts[m.name]
            name = internal[m.name]
            direct_type = types[m.name]
            if kind == "sum":
                partial.append(F.sum(column).alias(f"{name}_s"))
                final.append(F.sum(f"{name}_s").cast(direct_type).alias(name))
            elif kind == "count":
                partial.append(F.count(F.lit(1)).alias(f"{name}_c"))
                final.append(F.coalesce(F.sum(f"{name}_c"), F.lit(0)).cast(direct_type)
                             .alias(name))
            elif kind == "count_distinct":
                final.append(F.count_distinct(column).alias(name))
            else:  # mean of a column: exact sum over count
                partial += [F.sum(column).alias(f"{name}_s"), F.count(column).alias(f"{name}_c")]
                final.append((F.sum(f"{name}_s").cast("double")
                              / F.nullif(F.sum(f"{name}_c"), F.lit(0))).alias(name))
        grouped = source.groupBy(*keys)
        pre = grouped.agg(*partial) if partial else grouped.agg(F.count(F.lit(1)).alias("__n"))
        return pre, final

    # -- helpers ----------------------------------------------------------
    def _select(self, items, kind, labels, display_names=False) -> list[Selected]:
        out = []
        for item in items:
            request, alias = (item, None) if isinstance(item, str) else item
            resolved = (self.view.dimension(request) if kind == "dimension"
                        else self.view.measure(request))
            if alias is None:
                base = (resolved.display_name or resolved.name) if display_names else resolved.name
                alias = snake_case(base) if labels == "snake" else base
            out.append(Selected(resolved, alias))
        labels_seen = [s.label for s in out]
        if len(labels_seen) != len(set(labels_seen)):
            raise MetricViewError(f"repeated output labels {labels_seen}")
        return out

    def _filter_column(self, dimension: Dimension) -> str:
        """A name for a filter's values that no source column has."""
        return f"__f{self.view.dimensions.index(dimension)}"

    def _filters(self, where) -> tuple[list[Column], list[Dimension]]:
        if where is None:
            return [], []
        if isinstance(where, Mapping):
            dims, preds = [], []
            for name, value in where.items():
                d = self.view.dimension(name)
                dims.append(d)
                col = F.col(self._filter_column(d))
                preds.append(col.isNull() if value is None else col == F.lit(value))
            return preds, _unique(dims)
        dims = [self.view.dimension(n) for n in _BACKTICKED.findall(where)]
        text = _BACKTICKED.sub(lambda m: self._filter_column(self.view.dimension(m.group(1))), where)
        return [F.expr(text)], _unique(dims)

    def _derived_order(self, measures: Iterable[Measure]) -> list[Measure]:
        order: list[Measure] = []

        def visit(m: Measure):
            if not m.derived or m in order:
                return
            for ref in m.references:
                visit(self.view.measure(ref))
            order.append(m)

        for m in measures:
            visit(m)
        return order

    def _derived_expr(self, m: Measure, internal: Mapping[str, str], ratio_type: str) -> Column:
        def ref(match: re.Match) -> str:
            name = internal[self.view.measure(match.group(1)).name]
            return f"CAST(`{name}` AS DOUBLE)" if ratio_type == "double" else f"`{name}`"

        return F.expr(_MEASURE_REF.sub(ref, m.expr))

    @staticmethod
    def _sort_key(item) -> Column:
        if isinstance(item, tuple):
            label, direction = item
        else:
            parts = item.rsplit(None, 1)
            if len(parts) == 2 and parts[1].lower() in ("asc", "desc"):
                label, direction = parts
            else:
                label, direction = item, "asc"
        col = F.col(f"`{label}`")
        return col.desc_nulls_last() if direction.lower() == "desc" else col.asc_nulls_first()


def _metadata(f: Dimension | Measure) -> dict[str, Any]:
    """Field metadata carried on an output column for downstream tools."""
    meta: dict[str, Any] = {"field": f.name, "display_name": f.display_name or f.name,
                            "synonyms": list(f.synonyms)}
    fmt = getattr(f, "format", None)
    if fmt is not None:
        meta["format"] = {"type": fmt.type, "decimal_places": fmt.decimal_places,
                          "places": fmt.places, "currency_code": fmt.currency_code}
    if f.comment:
        meta["comment"] = f.comment
    return meta


def _unique(dims: list[Dimension]) -> list[Dimension]:
    seen: dict[str, Dimension] = {}
    for d in dims:
        seen.setdefault(d.name, d)
    return list(seen.values())
