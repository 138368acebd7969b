"""Money amounts of an order line, exact in decimal and rounded per line.

Each amount is computed on the exact decimal inputs and then cast to
``decimal(18,2)``, which rounds half up.  Net and discount round on their own,
so their sum may differ from the price by a cent; never derive one from the
other.  All three are null when the discount is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmetrics.sources.schemas import MONEY


def net_amount(price: Column, discount: Column) -> Column:
    """Price after discount: ``price * (1 - discount)``."""
    return (price * (F.lit(1) - discount)).cast(MONEY)


def discount_amount(price: Column, discount: Column) -> Column:
    """Money value of the discount: ``price * discount``."""
    return (price * discount).cast(MONEY)


def gross_revenue(price: Column, tax: Column, discount: Column) -> Column:
    """Price less discount plus tax on the undiscounted price.

    ``price * (1 + tax - discount)``; this is not the compounded
    ``price * (1 - discount) * (1 + tax)``.
    """
    return (price * (F.lit(1) + tax - discount)).cast(MONEY)
