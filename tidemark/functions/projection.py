"""The Lambert conformal conic projection as SQL expressions (Snyder, *Map Projections: A Working Manual*, 1987)."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class LambertConformalConic:
    """A projection with two standard parallels, on GRS80 by default. Angles are in degrees and lengths in metres."""

    parallels: tuple[float, float]
    origin_lat: float
    origin_lon: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def position(self, lon: str, lat: str) -> str:
        """Project a longitude and latitude to ``[x, y]``."""
        lat_1, lat_2 = self.parallels
        e = self._eccentricity
        cone_constant = math.log(
            self._parallel_radius(lat_1) / self._parallel_radius(lat_2)
        ) / (self._isometric(lat_2) - self._isometric(lat_1))
        equator_radius = (
            self._parallel_radius(lat_1)
            / cone_constant
            * math.exp(cone_constant * self._isometric(lat_1))
        )
        apex_northing = self.false_northing + equator_radius * math.exp(
            -cone_constant * self._isometric(self.origin_lat)
        )

        sin_lat = f"sin(radians({lat}))"
        radius = f"{equator_radius!r}D * exp({-cone_constant!r}D * (atanh({sin_lat}) - {e!r}D * atanh({e!r}D * {sin_lat})))"
        angle = f"{cone_constant!r}D * radians({lon} - ({self.origin_lon!r}D))"
        return f"""array(({self.false_easting!r}D + {radius} * sin({angle})) / {self.metres_per_unit!r}D,
            ({apex_northing!r}D - {radius} * cos({angle})) / {self.metres_per_unit!r}D)"""

    def geom(self, geom: str = "geom") -> str:
        """Project every position of a geometry, preserving its type, parts and rings."""
        coordinates = f"""transform({geom}.coordinates, rings ->
            transform(rings, ring -> transform(ring, p -> {self.position("get(p, 0)", "get(p, 1)")})))"""
        return f"CASE WHEN {geom} IS NOT NULL THEN named_struct('type', {geom}.type, 'coordinates', {coordinates}) END"

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _parallel_radius(self, lat: float) -> float:
        lat_rad = math.radians(lat)
        return (
            self.semi_major_axis
            * math.cos(lat_rad)
            / math.sqrt(1 - (self._eccentricity * math.sin(lat_rad)) ** 2)
        )

    def _isometric(self, lat: float) -> float:
        sin_lat = math.sin(math.radians(lat))
        return math.atanh(sin_lat) - self._eccentricity * math.atanh(
            self._eccentricity * sin_lat
        )


# EPSG:2263, the State Plane zone of New York City and Long Island, in US survey feet.
LONG_ISLAND_FEET = LambertConformalConic(
    parallels=(41 + 2 / 60, 40 + 40 / 60),
    origin_lat=40 + 10 / 60,
    origin_lon=-74.0,
    false_easting=300_000.0,
    metres_per_unit=1200 / 3937,
)
