"""Great-circle distance and speed labels for moves between cell sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equatorial Earth radius in kilometres used by the distance formula.
EARTH_RADIUS_KM = 6378.137

# Travel-mode labels by speed in km/h; each upper bound is inclusive and
# anything faster than the last bound is 'airplane'.
TRAVEL_MODES = [
    (1, "stay"),
    (12, "walk"),
    (25, "bike|run|traffic"),
    (40, "car"),
    (100, "subway|highway"),
    (250, "Fast Rail"),
]
FASTEST_MODE = "airplane"


def great_circle_km(lng1, lat1, lng2, lat2) -> Column:
    """Haversine distance in km between two (longitude, latitude) points in degrees."""
    rlat1, rlat2 = F.radians(lat1), F.radians(lat2)
    dlat = rlat1 - rlat2
    dlng = F.radians(lng1) - F.radians(lng2)
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlng / 2), 2))
    return F.asin(F.sqrt(h)) * 2 * F.lit(EARTH_RADIUS_KM)


def round_half_up_4(km) -> Column:
    """Distance rounded half up to four decimals."""
    return F.floor(km * 10000 + 0.5) / 10000.0


def travel_mode(speed_kmh) -> Column:
    """Label a speed; NULL speed (a user's last move) stays NULL."""
    expr = None
    for bound, label in TRAVEL_MODES:
        cond = speed_kmh <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(speed_kmh > F.lit(TRAVEL_MODES[-1][0]), F.lit(FASTEST_MODE))
