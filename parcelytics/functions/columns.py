"""Column expressions for lateness, calendar features and geography."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
EARTH_RADIUS_KM = 6371.0
_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude/longitude box."""
    lat_min: float
    lat_max: float
    lng_min: float
    lng_max: float


# The box around the marketplace's country, used to reject impossible
# coordinates: latitude -34 to 6, longitude -74 to -32, bounds included.
COUNTRY_BOX = BoundingBox(-34.0, 6.0, -74.0, -32.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivered(status="order_status") -> Column:
    """True only for the exact status ``delivered``; case and spaces count.

    A NULL status gives NULL, which filters treat as false.
    """
    return _col(status) == F.lit(DELIVERED)


def _arrived_after(delivered_at, estimated_at) -> Column:
    # A missing date compares as false: such an order counts as on time.
    return F.coalesce(_col(delivered_at) > _col(estimated_at), F.lit(False))


def late_flag(status="order_status", delivered_at="order_delivered_customer_date",
              estimated_at="order_estimated_delivery_date") -> Column:
    """Three-valued lateness: NULL unless the order is delivered, then
    whether it arrived after the estimate."""
    return F.when(delivered(status), _arrived_after(delivered_at, estimated_at))


def late_label(delivered_at="order_delivered_customer_date",
               estimated_at="order_estimated_delivery_date") -> Column:
    """The model's 0/1 label, never NULL."""
    return _arrived_after(delivered_at, estimated_at).cast("int")


def whole_days_between(start, end) -> Column:
    """Elapsed days from ``start`` to ``end``, rounded down.

    Six hours early is -1 and nine hours late is 0; 1 Jan 10:00 to 10 Jan
    00:00 is 8. ``datediff`` would count calendar boundaries instead and
    ``timestampdiff(DAY)`` truncates towards zero, so both differ.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("int")


def weekday_monday0(ts) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; NULL if any coordinate is NULL.

    The haversine term is capped at 1 so rounding can never push ``asin``
    out of its domain. ``least`` is not used because it skips NULLs.
    """
    la1, la2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = la2 - la1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlng / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def in_bounds(lat, lng, box: BoundingBox = COUNTRY_BOX) -> Column:
    """True if both coordinates are present and inside ``box``; never NULL."""
    inside = (_col(lat).between(box.lat_min, box.lat_max)
              & _col(lng).between(box.lng_min, box.lng_max))
    return F.coalesce(inside, F.lit(False))


def status_label(flag="is_late") -> Column:
    """``Late`` for true, ``On Time`` for false, NULL for NULL."""
    f = _col(flag)
    return F.when(f, F.lit("Late")).when(~f, F.lit("On Time"))
