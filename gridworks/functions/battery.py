"""Battery arithmetic: maximum current and power, and charge duration.

The effective voltage depends on the supply: the line voltage for DC, V/sqrt(2)
for one-phase AC and V*sqrt(3)/sqrt(2) for three-phase AC. Current is the
capacity-derived charge rate at that voltage, so power is always
1000 * capacity_kwh * c_rate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridworks.functions.parsing import strip_ws

# Supply types understood by the rating: direct current, one-phase AC, three-phase AC.
SUPPLY_TYPES = ("dc", "ac1", "ac3")
DEFAULT_EFFICIENCY = 0.80


def normalise_supply(supply: Column) -> Column:
    s = F.lower(strip_ws(supply))
    return F.when(s.isin(*SUPPLY_TYPES), s)


def effective_voltage(supply_norm: Column, voltage_v: Column) -> Column:
    return (F.when(supply_norm == "dc", voltage_v)
            .when(supply_norm == "ac1", voltage_v / F.lit(math.sqrt(2)))
            .when(supply_norm == "ac3", voltage_v * F.lit(math.sqrt(3)) / F.lit(math.sqrt(2))))


def max_current_a(capacity_kwh: Column, v_eff: Column, c_rate: Column) -> Column:
    """capacity * 1000 / v_eff * c_rate; NULL for missing inputs or v_eff <= 0."""
    ok = capacity_kwh.isNotNull() & c_rate.isNotNull() & v_eff.isNotNull() & (v_eff > 0)
    return F.when(ok, capacity_kwh * F.lit(1000.0) / v_eff * c_rate)


def charge_hours(capacity_kwh: Column, power_w: Column, efficiency: Column) -> Column:
    """Hours to move a full battery: capacity * 1000 / (power * efficiency)."""
    ok = capacity_kwh.isNotNull() & (power_w > 0) & (efficiency > 0)
    return F.when(ok, capacity_kwh * F.lit(1000.0) / (power_w * efficiency))
