"""Unit conversions, band limits and fixed-decimal formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOMINAL_HZ = 50.0
BAND_LO_HZ = 49.8
BAND_HI_HZ = 50.2


def hz_to_mhz(hz: Column, nominal: float = NOMINAL_HZ) -> Column:
    """Frequency in Hz to deviation from nominal in mHz."""
    return (hz - F.lit(nominal)) * F.lit(1000.0)


def mhz_to_hz(mhz: Column, nominal: float = NOMINAL_HZ) -> Column:
    """Deviation in mHz back to frequency in Hz."""
    return mhz / F.lit(1000.0) + F.lit(nominal)


def clamp(value: Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (least/greatest alone would skip it)."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))


def band_excursion(value: Column, lo: float, hi: float) -> Column:
    """'low' below the band, 'high' above it, NULL inside it or for NULL input."""
    return F.when(value < F.lit(lo), F.lit("low")).when(value > F.lit(hi), F.lit("high"))


def format_fixed(value: Column, decimals: int) -> Column:
    """Fixed-decimal text; NULL stays NULL (format_string would print 'null')."""
    return F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value))
