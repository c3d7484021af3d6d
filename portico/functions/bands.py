"""Rule-based labels used in the published results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Failure-risk bands: probability thresholds and their labels.
HIGH_RISK, MEDIUM_RISK = 0.70, 0.30
# Anomaly bands: score thresholds for flagged and unflagged doors.
CRITICAL_FROM, MEDIUM_FROM = 85.0, 60.0
# Door type implied by the family letter of a door id.
TYPE_BY_PREFIX = {"G-": "ECOline Home", "I-": "ROLLfast Industrial 300"}
DEFAULT_TYPE = "ECOline Pedestrian"


def probability_band(p: Column) -> Column:
    """'High Risk' from 0.70, 'Medium Risk' from 0.30, else 'Low Risk'."""
    return (
        F.when(p >= HIGH_RISK, "High Risk")
        .when(p >= MEDIUM_RISK, "Medium Risk")
        .otherwise("Low Risk")
    )


def anomaly_band(flag: Column, score: Column) -> Column:
    """Flagged doors are 'Critical' from 85, else 'High'; others 'Medium' from 60, else 'Normal'."""
    return (
        F.when((flag == 1) & (score >= CRITICAL_FROM), "Critical")
        .when(flag == 1, "High")
        .when(score >= MEDIUM_FROM, "Medium")
        .otherwise("Normal")
    )


def type_from_prefix(door_id: Column) -> Column:
    """Door type from the id prefix; anything unrecognised is a pedestrian door."""
    out = F.lit(DEFAULT_TYPE)
    for prefix, name in reversed(list(TYPE_BY_PREFIX.items())):
        out = F.when(door_id.startswith(prefix), name).otherwise(out)
    return out
