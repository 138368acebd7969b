"""A second metric view, over raw events: counts, users and value by type and day.

It shows that the metrics layer is not tied to order lines: the same
``MetricView`` evaluates any table with declared dimensions and measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmetrics.plans.metrics import BoundMetricView, Dimension, Measure, MetricView

EVENT_VIEW = MetricView(
    name="event_metrics",
    source="events",
    comment="Event activity by type and calendar day",
    dimensions=(
        Dimension("Event Type", "event_type", ("type", "kind")),
        Dimension("Event Date", "to_date(ts)", ("day", "date")),
    ),
    measures=(
        Measure("Event Count", "COUNT(1)", ("events", "number of events")),
        Measure("Distinct Users", "COUNT(DISTINCT user_id)", ("users", "active users")),
        Measure("Total Value", "SUM(value)", ("value",)),
        Measure("Value Per User",
                "MEASURE(`Total Value`) / NULLIF(MEASURE(`Distinct Users`), 0)",
                ("value per user", "arpu")),
    ),
)


def bind_event_metrics(events: DataFrame) -> BoundMetricView:
    return EVENT_VIEW.bind({"events": events})


def events_by_type_and_day(view: BoundMetricView) -> DataFrame:
    return view.query(
        dimensions=["Event Type", "Event Date"],
        measures=["Event Count", "Distinct Users", "Total Value", "Value Per User"],
    )
