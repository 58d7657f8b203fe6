"""Geohash functions at precision 5, which divides the globe into 8192 columns by 4096 rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    expr,
    format_string,
    radians,
    raise_error,
    reverse,
    sin,
    when,
)

# Standard geohash base32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

GRID_COLUMNS = 8192
GRID_ROWS = 4096


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Return true for valid coordinates, and false or null for NaN, missing or out-of-range ones."""
    return expr(f"abs({lat}) <= 90 AND abs({lng}) <= 180")


def geohash(lat: str, lng: str, strict: bool = False) -> Column:
    """Encode a point as a geohash.

    Invalid coordinates return null so that one bad event cannot stop a stream. If ``strict``, they fail the job.
    """
    encoded = expr(geohash_sql(lat, lng))
    if not strict:
        return encoded
    return coalesce(
        encoded,
        raise_error(format_string("(%s, %s) is no point on the globe", lat, lng)),
    )


def geo_key(lat: str, lng: str) -> Column:
    """Return the reversed geohash, which keeps neighbouring cells from hotspotting a key-ordered store."""
    return reverse(geohash(lat, lng))


def grid_column(lng: str) -> Column:
    """Return the grid column index, counted from longitude -180. A boundary belongs to the cell east of it."""
    return expr(_index_sql(lng, 180, GRID_COLUMNS))


def grid_row(lat: str) -> Column:
    """Return the grid row index, counted from the south pole. A boundary belongs to the cell north of it."""
    return expr(_index_sql(lat, 90, GRID_ROWS))


def cell_geohash(column: str, row: str) -> Column:
    """Return the geohash of the cell at the given grid column and row."""
    return expr(_cell_sql(column, row))


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to x, y and z on the unit sphere, which is continuous at the poles and the antimeridian.

    Equivalent coordinates, such as longitudes 180 and -180, map to the same vector.
    """
    lat_rad, lng_rad = radians(lat), radians(lng)
    radius = when(F.abs(lat) == 90, 0.0).otherwise(cos(lat_rad))
    return {
        "x": radius * cos(lng_rad),
        "y": radius * when(F.abs(lng) == 180, 0.0).otherwise(sin(lng_rad)),
        "z": sin(lat_rad),
    }


def geohash_sql(lat: str, lng: str) -> str:
    return _cell_sql(_index_sql(lng, 180, GRID_COLUMNS), _index_sql(lat, 90, GRID_ROWS))


def _index_sql(degrees: str, max_degrees: int, num_cells: int) -> str:
    # A cell spans 45/1024 degrees. Scaling a double by 1024 is exact and the rest is integer
    # arithmetic, so rounding error never moves a point across a cell boundary.
    index = f"(floor({degrees} * 1024) + {max_degrees * 1024}) DIV 45"
    return f"if(abs({degrees}) <= {max_degrees}, int(least({index}, {num_cells - 1})), NULL)"


def _cell_sql(column: str, row: str) -> str:
    # Each base32 digit interleaves three bits of one axis with two of the other, alternating axes.
    # A lookup table indexed by those two values avoids interleaving bits for every row.
    lookup_table = "".join(
        ALPHABET[_interleave_bits(three_bits, two_bits)]
        for three_bits in range(8)
        for two_bits in range(4)
    )
    digits = []
    (major, major_bits), (minor, minor_bits) = (column, 13), (row, 12)
    while major_bits:
        index = f"(shiftright({major}, {major_bits - 3}) & 7) * 4 + (shiftright({minor}, {minor_bits - 2}) & 3)"
        digits.append(f"get(split('{lookup_table}', ''), {index})")
        (major, major_bits), (minor, minor_bits) = (minor, minor_bits - 2), (
            major,
            major_bits - 3,
        )
    return f"concat({', '.join(digits)})"


def _interleave_bits(three_bits: int, two_bits: int) -> int:
    outer = f"{three_bits:03b}"
    inner = f"{two_bits:02b}"
    return int(outer[0] + inner[0] + outer[1] + inner[1] + outer[2], 2)
