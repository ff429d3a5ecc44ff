"""Column expressions on depth-event entry arrays (``[price, qty, ...]`` strings)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT
from tapewatch.functions.numeric import scale_volume, snap_price

ENTRY_TYPE = "array<struct<pos:int,price:double,volume:bigint>>"


def typed_entries(side: Column, scale: float = DEFAULT.volume_scale) -> Column:
    """Parse a side's entries into (pos, price, volume) structs.

    An entry is kept when its first item is a finite number above 0 and its
    second a finite number; the price is snapped, the quantity scaled and
    rounded half to even. A volume of 0 or less marks a delete. ``pos`` is
    the entry's index in the original array.
    """
    parsed = F.transform(
        F.coalesce(side, F.array().cast("array<array<string>>")),
        lambda e, i: F.struct(
            i.alias("pos"),
            F.trim(F.get(e, 0)).try_cast("double").alias("p"),
            F.trim(F.get(e, 1)).try_cast("double").alias("q"),
        ),
    )
    # NaN compares as larger than infinity, so both fail these bounds.
    endless = F.lit(float("inf"))
    kept = F.filter(parsed, lambda x: (x["p"] > 0) & (x["p"] < endless) & (x["q"] < endless) & (x["q"] > -endless))
    return F.transform(
        kept,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            snap_price(x["p"]).alias("price"),
            scale_volume(x["q"], scale).alias("volume"),
        ),
    )


def first_two_items(side: Column) -> Column:
    """Entries with at least two items, cut to their first two, order kept."""
    return F.transform(F.filter(side, lambda e: F.size(e) >= 2), lambda e: F.slice(e, 1, 2))
