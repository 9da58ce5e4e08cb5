"""The most profitable way to run a battery over known prices.

A battery that buys or sells at most a fixed amount in each step earns most with charges that are whole
multiples of one unit of energy: the largest that divides the capacity and both amounts. So an exact
best plan is a walk over these few charges, found backwards from the last step.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from math import gcd, lcm

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Price series solved together in a task.
TOGETHER = 128
MAX_LEVELS = 20_000


def _unit(*amounts: Fraction) -> Fraction:
    whole = lcm(*(a.denominator for a in amounts))
    return Fraction(gcd(*(int(a * whole) for a in amounts)), whole)


def best_moves(prices: np.ndarray, levels: int, up: int, down: int, efficiency: float) -> np.ndarray:
    """Units to store (positive) or take out (negative) at each step, for rows of prices.

    The charge starts at 0 and stays within 0 and ``levels`` units; it changes by at most ``up`` or ``-down`` a step.
    A stored unit costs ``price / efficiency``. Of equally good moves the smallest is chosen.
    """
    series, steps = prices.shape
    moves = np.array(sorted(range(-down, up + 1), key=abs))
    costs = np.where(moves > 0, moves / efficiency, moves)
    value = np.zeros((steps + 1, levels + 1, series))  # the most that can still be earned from a step and charge on
    for t in reversed(range(steps)):
        value[t] = value[t + 1]
        for move, cost in zip(moves, costs):
            lo, hi = max(0, -move), levels + 1 - max(0, move)
            np.maximum(value[t, lo:hi], value[t + 1, lo + move:hi + move] - cost * prices[:, t], out=value[t, lo:hi])
    charge, taken, rows = np.zeros(series, int), np.zeros((series, steps), int), np.arange(series)
    for t in range(steps):
        after = charge + moves[:, None]
        gain = value[t + 1, after.clip(0, levels), rows] - costs[:, None] * prices[:, t]
        taken[:, t] = moves[np.where((after >= 0) & (after <= levels), gain, -np.inf).argmax(axis=0)]
        charge += taken[:, t]
    return taken


def best_trades(capacity: float, buying: float, selling: float, efficiency: float) -> Callable[[Column], Column]:
    """Column function: arrays of prices → struct of two arrays, ``trade`` and ``charge``.

    These are the energy bought (positive) or sold (negative) at each step, and the charge after it.
    ``buying`` and ``selling`` are the most energy traded in a step; ``efficiency`` is the share of bought energy that is stored.
    """
    size, stored, sold = (Fraction(str(v)) for v in (capacity, buying, selling))
    stored *= Fraction(str(efficiency))
    unit = _unit(size, stored, sold)
    levels, up, down = (int(v / unit) for v in (size, stored, sold))
    if levels > MAX_LEVELS:
        raise ValueError(f"capacity and amounts a step share no larger unit than {float(unit)}")

    @F.pandas_udf("trade array<double>, charge array<double>")
    def trades(prices: pd.Series) -> pd.DataFrame:
        found = []
        for first in range(0, len(prices), TOGETHER):
            part = prices.iloc[first:first + TOGETHER]
            padded = np.zeros((len(part), max(map(len, part))))  # steps after a short series are worth nothing
            for row, series in zip(padded, part):
                row[:len(series)] = series
            units = best_moves(padded, levels, up, down, efficiency)
            stored = units * float(unit)
            energy = np.where(units > 0, stored / efficiency, stored)
            found += [(e[:len(series)], c[:len(series)]) for e, c, series in zip(energy, stored.cumsum(axis=1), part)]
        return pd.DataFrame(found, columns=["trade", "charge"])

    return trades
