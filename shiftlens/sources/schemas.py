"""Declared schemas of the raw marketplace tables.

Ids are 64-bit integers, flags nullable 0/1 integers and times zoneless
timestamps holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


WORKER_FLAG_FIELDS = [
    "is_email_verified", "is_phonenum_verified", "is_unsubscribe", "has_resume",
    "is_device", "is_partial", "is_unsubscribe_introductions", "is_unsubscribe_looking",
    "is_reference_signup", "can_carpool", "has_vehicle", "has_driving_license",
    "is_video_approved", "has_limited_gig_access", "has_followed_region_onboarding",
    "has_work_experience", "w2_eligible", "motor_vehicle_check_status",
]

SCHEMAS: dict[str, T.StructType] = {
    "regions": _schema(("id", L), ("name", S), ("displayname", S), ("geocode", S),
                       ("timezone", S)),
    "companies": _schema(("id", L), ("name", S), ("business_type_reference", I),
                         ("business_type_name", S), ("is_internal_only", I),
                         ("has_enabled_position_rate", I), ("date_created", TS)),
    "businesses": _schema(("id", L), ("company_id", L), ("name", S), ("region", I),
                          ("regionmapping_id", L), ("place_id", L), ("place_latitude", D),
                          ("place_longitude", D), ("place_zipcode", S), ("place_timezone", S),
                          ("place_regionmapping_id", L)),
    "gig_templates": _schema(("id", L), ("business_id", L), ("company_id", L),
                             ("position_fk_id", I), ("position_name", S), ("has_parking", I),
                             ("is_draft", I), ("w2_employees_only", I),
                             ("background_check_required", I), ("has_free_meals", I),
                             ("is_long_term_assignment", I)),
    "shift_groups": _schema(("id", L), ("gig_id", L), ("overbook_shiftgroup_id", L),
                            ("created_at", TS), ("starts_at", TS), ("ends_at", TS),
                            ("break_length", I), ("is_break_paid", I),
                            ("booking_applicant_rate_usd", D),
                            ("current_applicant_rate_usd", D)),
    "shifts": _schema(("id", L), ("shift_group_id", L), ("gig_id", L), ("worker_id", L),
                      ("actual_starts_at", TS), ("actual_ends_at", TS), ("is_cancelled", I),
                      ("is_shift_lead", I), ("rating_by_worker", D), ("rating_by_business", D),
                      ("business_rate_usd", D), ("applicant_rate_usd", D),
                      ("booking_fee_usd", D)),
    "worker_log": _schema(("id", L), ("worker_id", L), ("shift_id", L), ("event", I),
                          ("created_at", TS), ("recorded_at", TS), ("is_deleted", I)),
    "workers": _schema(("id", L), ("user_id", L), ("regionmapping_id", L),
                       ("inferred_regionmapping_id", L), ("worker_status", S),
                       ("worker_level", S), ("applicant_app_os", S), ("geocode", S),
                       ("zipcode", S), ("background_check_status", I), ("w2_status", I),
                       ("like_count", I), ("unlike_count", I), ("noshow_count", I),
                       ("date_created", TS), ("date_modified", TS), ("last_login", TS),
                       ("last_active", TS), ("worker_level_updated_at", TS),
                       *[(flag, I) for flag in WORKER_FLAG_FIELDS]),
    "level_log": _schema(("id", L), ("worker_id", L), ("level", S), ("created_at", TS)),
    "quiz_scores": _schema(("id", L), ("user_id", L), ("quiz_config_id", L), ("score", D),
                           ("has_passed", I), ("created_at", TS)),
    "work_experience": _schema(("id", L), ("user_id", L), ("business_id", L),
                               ("company_name", S), ("title", S), ("description", S),
                               ("startmonth", S), ("startyear", S), ("endmonth", S),
                               ("endyear", S), ("is_present", I), ("is_staffing_agency", I),
                               ("is_deleted", I), ("date_created", TS), ("date_modified", TS)),
    "app_events": _schema(("event_id", L), ("session_id", L), ("user_id", S), ("device_id", S),
                          ("event_type", S), ("client_event_time", TS),
                          ("server_received_at", TS), ("page_url", S),
                          ("event_properties", S)),
    "bookings": _schema(("id", L), ("worker_id", L), ("shift_id", L), ("booked_at", TS), ("cancelled_at", TS)),
}

# Tables of the operational database and the app; bookings come from a system of their own.
SOURCE_TABLES = [name for name in SCHEMAS if name != "bookings"]
