"""Business rules that are lists of ids or fixed numbers, kept in one place."""

from __future__ import annotations

from dataclasses import dataclass

# Worker-log event codes and the name each one carries in the features.
EVENT_CODES = {
    "business_cancel": 1,
    "rated_by_worker": 5,
    "rated_by_business": 6,
    "worker_assigned": 9,
    "worker_unassigned": 10,
    "no_show": 15,
    "no_show_corrected": 55,
    "worker_cancel": 26,
    "auto_cancel": 43,
    "excuse_cancel": 56,
    "minor_tardy": 47,
    "major_tardy": 48,
    "event_hold_released": 51,
    "event_hold_active": 52,
    "shift_lead": 66,
}

# The fifteen known codes in ascending order.
KNOWN_EVENT_CODES = sorted(EVENT_CODES.values())

# Codes whose event time is kept per worker and shift: the latest time for most,
# the earliest for shift leads.
LATEST_TIME_EVENTS = [
    "worker_assigned", "worker_unassigned", "no_show", "no_show_corrected",
    "worker_cancel", "auto_cancel", "excuse_cancel",
]
EARLIEST_TIME_EVENTS = ["shift_lead"]

# Worker tier levels, as the tier log spells them.
TIER_LEVELS = ["gold", "silver", "bronze", "platinum"]

# Profile flags of the workers table; the first seventeen default to 0.
WORKER_FLAGS = [
    "is_email_verified", "is_phonenum_verified", "is_unsubscribe", "has_resume",
    "is_device", "is_partial", "is_unsubscribe_introductions", "is_unsubscribe_looking",
    "is_reference_signup", "can_carpool", "has_vehicle", "has_driving_license",
    "is_video_approved", "has_limited_gig_access", "has_followed_region_onboarding",
    "has_work_experience", "motor_vehicle_check_status", "w2_eligible",
]
FLAGS_KEEPING_NULL = ["motor_vehicle_check_status"]

# Hour boundaries before a shift start under which a cancellation is "urgent".
URGENT_HOURS = 25


@dataclass(frozen=True)
class FeatureConfig:
    """Id lists and constants the business and fill-rate features depend on."""

    # Gig position excluded from every business feature.
    excluded_position: int = 25
    # Company business type that marks light-industrial work.
    industrial_business_type: int = 5
    # Positions that count as light-industrial for the partner-sector label.
    industrial_positions: tuple[int, ...] = (29, 30, 31, 37, 39, 42, 46)
    # Companies left out of the business summary, and companies treated as
    # industrial for the sector labels. Empty by default.
    excluded_companies: tuple[int, ...] = ()
    industrial_companies: tuple[int, ...] = ()
    # Fixed offset, in hours, of the partner-tenure clock (Pacific daylight time).
    tenure_offset_hours: int = -7
    # Region whose centre longitude is overridden, and the longitude used.
    centre_override_region: int = 74
    centre_override_longitude: float = -112.0741417
    # Wage band edges in dollars per hour.
    wage_band_edges: tuple[float, ...] = (15.0, 25.0, 40.0)
    # Recency bucket edges, in days, for the clickstream features.
    session_bucket_edges: tuple[int, ...] = (1, 3, 7, 30)
    session_bucket_names: tuple[str, ...] = ("lte_1_day", "lte_3_day", "lte_7_day",
                                             "lte_30_day", "gt_30_day")
    # Days of clickstream the session features read.
    session_span_days: int = 31


DEFAULT_CONFIG = FeatureConfig()
