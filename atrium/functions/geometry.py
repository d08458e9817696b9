"""Column expressions for longitude and latitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GRID_STEPS = 2**31 - 1


def is_valid_position(
    longitude: str = "longitude", latitude: str = "latitude"
) -> Column:
    """Check that both coordinates are in range. The result is false for NaN and never true for null."""
    return F.expr(
        f"{longitude} >= -180 AND {longitude} <= 180 AND {latitude} >= -90 AND {latitude} <= 90"
    )


def squared_distance_sql(x: str, y: str, other_x: str, other_y: str) -> str:
    """Return :func:`squared_distance` as a SQL string, for use inside a SQL lambda."""
    return f"(({x} - {other_x}) * ({x} - {other_x}) + ({y} - {other_y}) * ({y} - {other_y}))"


def squared_distance(
    x: str = "longitude",
    y: str = "latitude",
    other_x: str = "shop_longitude",
    other_y: str = "shop_latitude",
) -> Column:
    """Return the squared Euclidean distance in degrees. Jobs compare distances within a mall, so no root is needed."""
    return F.expr(squared_distance_sql(x, y, other_x, other_y))


def z_order(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Return the Z-order (Morton) code of a position. Points with nearby codes tend to be close in space."""

    def spread_bits(fraction: str) -> str:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin(bigint({fraction} * {_GRID_STEPS})), 4, 10))"

    lon_bits = spread_bits(f"({longitude} + 180) / 360")
    lat_bits = spread_bits(f"({latitude} + 90) / 360")
    return F.expr(f"{lon_bits} * 2 + {lat_bits}")
