"""sRGB to CIELAB under the D65 white point (IEC 61966-2-1 and CIE 1976)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Linear sRGB to XYZ, rows X, Y, Z.
SRGB_TO_XYZ = (
    (0.4124564, 0.3575761, 0.1804375),
    (0.2126729, 0.7151522, 0.0721750),
    (0.0193339, 0.1191920, 0.9503041),
)
# D65 reference white (X, Y, Z).
D65_WHITE = (0.95047, 1.0, 1.08883)
# CIE 1976 constants: the cube-root threshold (6/29)^3 and the linear segment slope and offset.
LAB_EPSILON = (6.0 / 29.0) ** 3
LAB_SLOPE = 841.0 / 108.0
LAB_OFFSET = 4.0 / 29.0


def _linear(channel: Column) -> Column:
    c = channel.cast("double") / 255.0
    return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4))


def _f(t: Column) -> Column:
    return F.when(t > LAB_EPSILON, F.cbrt(t)).otherwise(t * LAB_SLOPE + LAB_OFFSET)


def lab_columns(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """(L, a, b) expressions for 0-255 sRGB channels; a null channel gives nulls."""
    lin = (_linear(r), _linear(g), _linear(b))
    xyz = [sum(w * c for w, c in zip(row, lin)) / white for row, white in zip(SRGB_TO_XYZ, D65_WHITE)]
    fx, fy, fz = (_f(v) for v in xyz)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def lab_sql(r: str = "R", g: str = "G", b: str = "B") -> str:
    """The same conversion as a SQL select list (for a pipeline's SQL stage)."""
    def lin(c: str) -> str:
        v = f"(CAST({c} AS DOUBLE) / 255.0)"
        return f"(CASE WHEN {v} <= 0.04045 THEN {v} / 12.92 ELSE pow(({v} + 0.055) / 1.055, 2.4) END)"

    lr, lg, lb = lin(r), lin(g), lin(b)
    xyz = [
        f"(({row[0]!r} * {lr} + {row[1]!r} * {lg} + {row[2]!r} * {lb}) / {white!r})"
        for row, white in zip(SRGB_TO_XYZ, D65_WHITE)
    ]

    def f(t: str) -> str:
        return f"(CASE WHEN {t} > {LAB_EPSILON!r} THEN cbrt({t}) ELSE {t} * {LAB_SLOPE!r} + {LAB_OFFSET!r} END)"

    fx, fy, fz = (f(v) for v in xyz)
    return (
        f"116.0 * {fy} - 16.0 AS labL, 500.0 * ({fx} - {fy}) AS labA, 200.0 * ({fy} - {fz}) AS labB"
    )
