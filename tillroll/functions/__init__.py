"""Column expressions and SQL functions of the retail reports."""

from tillroll.functions.columns import (
    age_segment,
    age_years,
    as_of_date,
    complaint_status,
    delay_image,
    full_address,
    half_up_ratio,
    is_open,
    is_resolved,
    long_date,
    parsed_quantity,
    quantity_is_malformed,
    rounded_amount,
    sunday_week,
    utc_date,
)

__all__ = [
    "age_segment",
    "age_years",
    "as_of_date",
    "complaint_status",
    "delay_image",
    "full_address",
    "half_up_ratio",
    "is_open",
    "is_resolved",
    "long_date",
    "parsed_quantity",
    "quantity_is_malformed",
    "rounded_amount",
    "sunday_week",
    "utc_date",
]
