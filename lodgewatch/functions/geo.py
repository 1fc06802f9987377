"""Places, great-circle distances and a grid over the whole globe. Columns are passed by name."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Cells this small still have a number that fits in 64 bits.
MIN_CELL_SIZE_M = 0.01

Coordinates = tuple[str, str]
COORDINATE_COLUMNS: Coordinates = ("latitude", "longitude")


def is_valid_location(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Whether two doubles lie on the globe. (0, 0) is how the feeds say 'unknown'."""
    return F.expr(
        f"abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND ({latitude} != 0 OR {longitude} != 0)"
    )


def distance_m(a: Coordinates, b: Coordinates) -> Column:
    """Great-circle metres between two places."""
    haversine = (
        f"pow(sin(radians({b[0]} - {a[0]}) / 2), 2)"
        f" + cos(radians({a[0]})) * cos(radians({b[0]})) * pow(sin(radians({b[1]} - {a[1]}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1D)))")


def to_millimetres(metres: Column) -> Column:
    """A distance as it is compared: rounded to whole millimetres."""
    return F.floor(metres * 1000 + 0.5)


def is_within_radius(metres: Column, radius_m: float) -> Column:
    """Whether a distance, rounded to millimetres, is at most the radius."""
    return to_millimetres(metres) <= round(radius_m * 1000)


def position(place: Coordinates) -> list[Column]:
    """The place as x, y and z in metres from the Earth's centre. Chords between these need no trigonometry."""
    latitude, longitude = (f"radians({axis})" for axis in place)
    axes = (
        f"cos({latitude}) * cos({longitude})",
        f"cos({latitude}) * sin({longitude})",
        f"sin({latitude})",
    )
    return [F.expr(f"coalesce({EARTH_RADIUS_M}D * {axis}, 0D)") for axis in axes]


def chord_m(arc_m: float) -> float:
    """The length of the straight line between two places that are `arc_m` apart on the ground."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / EARTH_RADIUS_M / 2)


class Grid:
    """Cells that are at most `size_m` high and wide, each of which can be cut four by four down to `max_depth`.

    The globe is cut into bands of equal height. Each band has just enough columns to keep its cells no wider than
    high, so cells have about the same size everywhere, poles included. Cell numbers are never null, which spares
    a join the filter that would compute them a second time.
    """

    def __init__(self, size_m: float):
        self.max_depth = int(math.log(size_m / MIN_CELL_SIZE_M, 4))
        self._bands = math.ceil(180 * METRES_PER_DEGREE / size_m) + 1
        self._step = f"{size_m / METRES_PER_DEGREE}D"

    def cell(self, place: Coordinates = COORDINATE_COLUMNS, depth: int = 0) -> Column:
        """The number of the cell that holds the place after `depth` cuts. No number occurs at two depths."""
        up = self._height(place)
        across = f"least(({place[1]} + 180) / 360, 1 - 1e-15D) * {self._column_count(f'floor({up})')}"
        return self._number(
            f"floor({up} * {4**depth})", f"floor({across} * {4**depth})", depth
        )

    def bands_around(self, place: Coordinates, reach_m: float) -> Column:
        """The bands that come within `reach_m` of the place."""
        up = self._height(place)
        reach = f"{reach_m / METRES_PER_DEGREE}D / {self._step}"
        return F.expr(
            f"sequence(greatest(0L, floor({up} - {reach})), floor({up} + {reach}))"
        )

    def columns_around(self, place: Coordinates, reach_m: float, band: str) -> Column:
        """The columns of `band` that may come within `reach_m` of the place, counted on past the date line."""
        latitude, longitude = place
        count = self._column_count(band)
        angle = f"{reach_m / METRES_PER_DEGREE}D"
        reach = f"least(180D, {angle} / cos(radians(least(90D, abs({latitude}) + {angle}))))"
        first = f"floor(({longitude} + 180 - {reach}) / 360 * {count})"
        last = f"floor(({longitude} + 180 + {reach}) / 360 * {count})"
        return F.expr(f"sequence({first}, least({last}, {first} + {count} - 1))")

    def cell_at(self, band: str, column: str) -> Column:
        """The number of the cell in a band and one of its `columns_around`."""
        return self._number(
            band, f"pmod({column}, {self._column_count(band)})", depth=0
        )

    def _number(self, row: str, column: str, depth: int) -> Column:
        """Row and column take 32 bits each. The rows of each depth are numbered beyond those of the one before."""
        return F.expr(
            f"coalesce(shiftleft({row} + {self._bands * 4**depth}L, 32) | {column}, 0L)"
        )

    def _height(self, place: Coordinates) -> str:
        return f"(({place[0]} + 90) / {self._step})"

    def _column_count(self, band: str) -> str:
        widest_at = (
            f"greatest(0D, abs(({band} + 0.5D) * {self._step} - 90) - {self._step} / 2)"
        )
        return f"greatest(1L, ceil(360 / {self._step} * cos(radians({widest_at}))))"
