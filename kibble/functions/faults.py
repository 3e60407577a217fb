"""Expressions that recognise and repair the planted dirty values of an order table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kibble.config import COUNTRIES

# Reason names in the order they are listed.
FAULT_NAMES: tuple[str, ...] = ("country", "qty", "category", "payment")


def fault_flags(countries: Sequence[str] = COUNTRIES, qty_low: int = 1, qty_high: int = 5) -> dict[str, Column]:
    """One boolean per fault: non-canonical country, quantity out of range, blank category
    or payment type. NULL country and NULL category are not faults."""
    country = F.col("country").isNotNull() & ~F.col("country").isin(*countries)
    qty = F.coalesce((F.col("qty") < qty_low) | (F.col("qty") > qty_high), F.lit(False))
    category = F.coalesce(F.col("product_category") == F.lit(""), F.lit(False))
    payment = F.coalesce(F.col("payment_type") == F.lit(""), F.lit(False))
    return {"country": country, "qty": qty, "category": category, "payment": payment}


def fault_count(flags: dict[str, Column]) -> Column:
    """Number of true flags, 0 to 4."""
    total = F.lit(0)
    for c in flags.values():
        total = total + c.cast("int")
    return total


def fault_reasons(flags: dict[str, Column]) -> Column:
    """Array of the names of the true flags, in ``FAULT_NAMES`` order."""
    return F.filter(
        F.array(*[F.when(flags[n], F.lit(n)) for n in FAULT_NAMES]),
        lambda x: x.isNotNull(),
    )


def canonical_country(col: Column, countries: Sequence[str] = COUNTRIES) -> Column:
    """The canonical spelling when ``col`` equals one of ``countries`` ignoring case."""
    out = col
    for name in reversed(countries):
        out = F.when(F.lower(col) == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out
