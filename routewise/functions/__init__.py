"""Column expressions shared by the operators; all run inside Spark's generated code."""

from routewise.functions.calendar import (
    decode_phase,
    decode_weekday,
    previous_workday,
    truncate_to_day,
    week_start,
)
from routewise.functions.labels import (
    classify_outcome,
    classify_service,
    flag_positive_sale,
    flag_sale_made,
    label_no_sale,
)
from routewise.functions.numeric import round_cases
from routewise.functions.text import (
    is_missing_text,
    null_missing_text,
    reason_code,
    reason_key,
    squeeze_spaces,
)

__all__ = [
    "classify_outcome",
    "classify_service",
    "decode_phase",
    "decode_weekday",
    "flag_positive_sale",
    "flag_sale_made",
    "is_missing_text",
    "label_no_sale",
    "null_missing_text",
    "previous_workday",
    "reason_code",
    "reason_key",
    "round_cases",
    "squeeze_spaces",
    "truncate_to_day",
    "week_start",
]
