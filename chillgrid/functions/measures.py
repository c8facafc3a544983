"""Unit conversions and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Telemetry vendor whose devices report Fahrenheit when no unit is sent.
FAHRENHEIT_VENDOR = "COLDEYE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def celsius(
    temp_value: Column | str,
    temp_unit: Column | str,
    vendor: Column | str,
    fahrenheit_vendor: str = FAHRENHEIT_VENDOR,
) -> Column:
    """Temperature in Celsius.

    A missing unit is taken as ``F`` for the Fahrenheit vendor and ``C``
    otherwise. ``F`` in either case converts by ``(v - 32) * 5 / 9``; any
    other unit text passes the value through unchanged.
    """
    unit = F.coalesce(
        _col(temp_unit), F.when(_col(vendor) == fahrenheit_vendor, F.lit("F")).otherwise(F.lit("C"))
    )
    v = _col(temp_value)
    return F.when(F.upper(unit) == "F", (v - 32.0) * 5.0 / 9.0).otherwise(v)


def eaches(quantity: Column | str, uom: Column | str, eaches_per_case: Column | str) -> Column:
    """Quantity in eaches: ``EA`` as is, ``CS`` times the pack size, NULL for anything else."""
    q, u = _col(quantity), _col(uom)
    return F.when(u == "EA", q).when(u == "CS", q * _col(eaches_per_case))


def unresolved_uom(uom: Column | str, eaches_per_case: Column | str) -> Column:
    """1 for a case line whose SKU has no pack size, else 0 (int)."""
    return F.when((_col(uom) == "CS") & _col(eaches_per_case).isNull(), 1).otherwise(0).cast("int")


def pipe_key(*parts: Column | str) -> Column:
    """Parts joined by ``|`` as text; NULL when any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)
