"""Column expressions for parsing and normalising prices and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT


def finite_double(text: Column | str) -> Column:
    """Parse text (trimmed) as a double; null unless it is a finite number."""
    x = F.trim(F.col(text) if isinstance(text, str) else text).try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def snap_price(price: Column | str, decimals: int = DEFAULT.price_decimals) -> Column:
    """Round a price to ``decimals`` places, half away from zero, on the scaled value."""
    p = F.col(price) if isinstance(price, str) else price
    scale = float(10**decimals)
    return F.round(p * F.lit(scale), 0) / F.lit(scale)


def scale_volume(qty: Column | str, scale: float = DEFAULT.volume_scale) -> Column:
    """Quantity times ``scale``, rounded half to even, as a long."""
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.rint(q * F.lit(scale)).cast("long")


def round_half_even(x: Column, decimals: int) -> Column:
    """Round to ``decimals`` places with ties to even on the scaled double."""
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column, decimals: int) -> Column:
    """Round to ``decimals`` places with ties away from zero (Spark's ``round``)."""
    return F.round(x, decimals)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as a double; ``default`` when den is 0 or null."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if default is None else F.coalesce(out, F.lit(default))


def hash_unit(*parts: Column | str) -> Column:
    """A reproducible draw in [0, 1) from the md5 of the joined parts.

    The first eight hex digits of md5 give a 32-bit integer; dividing by 2^32
    gives a uniform value that depends only on the parts, never on
    partitioning or task order.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_int(lo: int, hi: int, *parts: Column | str) -> Column:
    """A reproducible integer in [lo, hi] drawn from ``hash_unit``."""
    return (F.lit(lo) + F.floor(hash_unit(*parts) * F.lit(hi - lo + 1))).cast("long")
