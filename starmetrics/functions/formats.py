"""Display formats of measures: numbers, currency and percentages.

A format rounds half up to its places and renders the digits with thousands
grouping:

* ``max`` places drops trailing zeros and a bare decimal point,
* ``exact`` places always shows that many decimals,
* ``all`` shows every digit of the exact value.

Currency puts its symbol before the digits and after any minus sign.
Percentages of fractions are multiplied by 100 first; a measure already on a
0 to 100 scale is marked ``scaled`` and is not.  Null stays null.  Formatting
is a projection, so sort on the unformatted values first.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType

# Symbols of the currency codes a format may name.
CURRENCY_SYMBOLS = {"USD": "$"}

# Digits shown for ``all`` places of a floating-point value.
_ALL_FLOAT_PLACES = 17


@dataclass(frozen=True)
class Format:
    type: str = "number"  # number, currency or percentage
    decimal_places: str = "max"  # max, exact or all
    places: int = 2
    currency_code: str | None = None
    hide_group_separator: bool = False
    scaled: bool = False  # a percentage already multiplied by 100

    @classmethod
    def from_spec(cls, spec: dict[str, Any] | None) -> Format | None:
        if not spec:
            return None
        places = spec.get("decimal_places") or {}
        return cls(
            type=str(spec.get("type", "number")),
            decimal_places=str(places.get("type", "max")),
            places=int(places.get("places", 0 if places.get("type") == "all" else 2)),
            currency_code=spec.get("currency_code"),
            hide_group_separator=bool(spec.get("hide_group_separator", False)),
            scaled=bool(spec.get("scaled", False)),
        )


def _pattern(grouping: bool, min_places: int, max_places: int) -> str:
    whole = "#,##0" if grouping else "0"
    if max_places <= 0:
        return whole
    return whole + "." + "0" * min_places + "#" * (max_places - min_places)


def _format_number(value: Column, pattern: str) -> Column:
    """SQL ``format_number(value, pattern)`` with a DecimalFormat pattern."""
    return F.call_function("format_number", value, F.lit(pattern))


def format_measure(value: Column, fmt: Format, data_type: DataType | None = None) -> Column:
    """Render ``value`` as a display string under ``fmt``."""
    grouping = not fmt.hide_group_separator
    x = value
    if fmt.type == "percentage" and not fmt.scaled:
        x = x * F.lit(100)
    if fmt.decimal_places == "all":
        if isinstance(data_type, DecimalType):
            places = data_type.scale
        elif isinstance(data_type, FractionalType) or fmt.type == "percentage":
            places = _ALL_FLOAT_PLACES
        else:
            places = 0
        body = _format_number(F.abs(x), _pattern(grouping, 0, places))
    elif fmt.decimal_places == "exact":
        body = _format_number(F.round(F.abs(x), fmt.places),
                              _pattern(grouping, fmt.places, fmt.places))
    else:
        body = _format_number(F.round(F.abs(x), fmt.places), _pattern(grouping, 0, fmt.places))
    symbol = CURRENCY_SYMBOLS.get(fmt.currency_code or "USD", fmt.currency_code or "")
    prefix = F.lit(symbol) if fmt.type == "currency" else F.lit("")
    suffix = F.lit("%") if fmt.type == "percentage" else F.lit("")
    if fmt.decimal_places == "all":
        negative = x < 0
    else:
        negative = F.round(x, fmt.places) < 0
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, prefix, body, suffix)
    )
