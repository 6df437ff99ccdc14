"""``Column`` builders shared by the operators. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from .columns import (
    COUNTRY_BOX, EARTH_RADIUS_KM, DELIVERED, BoundingBox, delivered, haversine_km, in_bounds,
    late_flag, late_label, status_label, whole_days_between, weekday_monday0,
)

__all__ = [
    "COUNTRY_BOX", "EARTH_RADIUS_KM", "DELIVERED", "BoundingBox", "delivered", "haversine_km",
    "in_bounds", "late_flag", "late_label", "status_label", "whole_days_between",
    "weekday_monday0",
]
