"""Column expressions shared by the operators; all of them stay JVM-side."""

from portico.functions.text import clean_text, is_blank, nan_text_to_null, strip_ws
from portico.functions.flags import any_flag_equals_one, any_flag_nonzero
from portico.functions.numeric import (
    fractional_days,
    nan_to_null,
    ratio_half_up,
    round_half_even,
)
from portico.functions.bands import anomaly_band, probability_band, type_from_prefix

__all__ = [
    "clean_text",
    "is_blank",
    "nan_text_to_null",
    "strip_ws",
    "any_flag_equals_one",
    "any_flag_nonzero",
    "fractional_days",
    "nan_to_null",
    "ratio_half_up",
    "round_half_even",
    "anomaly_band",
    "probability_band",
    "type_from_prefix",
]
