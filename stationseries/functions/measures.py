"""Measure cleaning, the ordered repair rules and row-local derived quantities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def finite_or_null(x: Column | str) -> Column:
    """The value, or null when it is NaN or +/- infinity. Sentinels such as -999 stay."""
    c = _c(x)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def z(x: Column | str) -> Column:
    """A null term counts as zero."""
    return F.coalesce(_c(x), F.lit(0.0))


# --- ordered repairs; each rule sees the result of the previous one -------------------------

def repair_tmax(t: Column, tmax: Column, tmin: Column) -> Column:
    """R1: inverted extremes mirror the minimum about T (null when T is null)."""
    return F.when(tmax < tmin, t + (t - tmin)).otherwise(tmax)


def impute_t(t: Column, tmax: Column, tmin: Column) -> Column:
    """R2: a missing T becomes the midpoint of strictly ordered extremes."""
    return F.when(t.isNull() & (tmax > tmin), (tmax + tmin) / 2).otherwise(t)


def repair_tmin(t: Column, tmax: Column, tmin: Column) -> Column:
    """R3: a missing minimum, or one above T while the maximum is also above T, mirrors Tmax about T."""
    return F.when(tmin.isNull() | ((tmax > t) & (tmin > t)), t - (tmax - t)).otherwise(tmin)


def fill_precipitation(p: Column) -> Column:
    """R4: missing precipitation is no precipitation."""
    return F.coalesce(p, F.lit(0.0))


# --- row-local features ----------------------------------------------------------------------

def temp_asymmetry(t: Column, tmax: Column, tmin: Column) -> Column:
    """(T - Tmin) / (Tmax - Tmin + 0.01) clipped to [0, 1]; null stays null.

    A zero denominator follows IEEE division: 1, 0 or null for a positive, negative or zero numerator.
    """
    num = t - tmin
    den = (tmax - tmin) + 0.01
    ratio = F.when(den == 0, F.when(num > 0, F.lit(1.0)).when(num < 0, F.lit(0.0))).otherwise(F.try_divide(num, den))
    return F.when(ratio < 0, F.lit(0.0)).when(ratio > 1, F.lit(1.0)).otherwise(ratio)


def saturation_vapor_pressure(t: Column) -> Column:
    """Magnus formula, hPa, T in degrees C; null where T + 237.3 is zero."""
    return F.lit(6.11) * F.exp(F.try_divide(F.lit(17.27) * t, t + 237.3))


def air_mass(t: Column, rh: Column) -> Column:
    """Air-mass indicator T + 0.2 (RH - 50)."""
    return t + (rh - 50) * 0.2


def month_angle(month: Column) -> Column:
    return F.lit(2 * math.pi) * month / 12


def day_angle(doy: Column) -> Column:
    return F.lit(2 * math.pi) * doy / 365.25


def seasonal_transition(doy: Column) -> Column:
    """sin^2(4 pi doy / 365.25): peaks four times a year, between the seasons."""
    s = F.sin(F.lit(4 * math.pi) * doy / 365.25)
    return s * s
