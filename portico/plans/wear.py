"""Signs of wear: since when a door runs hotter, and which behaviour brings incidents sooner."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.functions.bands import type_from_prefix
from portico.operators.behavior import METRIC_COLUMNS
from portico.operators.change_points import temperature_stretches
from portico.operators.intervals import incident_gaps
from portico.operators.proportional_hazards import fit_hazards
from portico.plans.ingest import clean_operations_logs_frame
from portico.plans.segmentation import Z, standardized_behavior_features
from portico.plans.service import CLOCK_RESET_BEFORE
from portico.sources.tables import read_raw


def motor_temperature_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days between which a door's motor temperature shifted."""
    set_clock = F.col("timestamp") >= F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz")
    return temperature_stretches(clean_operations_logs_frame(spark, root).where(set_clock))


def hazard_factors(gaps: DataFrame, features: DataFrame) -> DataFrame:
    """How strongly each feature of a door (door_id, z_...) brings its next incident sooner.

    `gaps` has a row per incident with the door's next one; the wait after a door's last incident is
    still open. Doors are compared with others of their type.
    """
    end = F.coalesce("next_timestamp", gaps.agg(F.max("timestamp")).scalar())
    waits = gaps.select(
        "door_id",
        type_from_prefix(F.col("door_id")).alias("stratum"),
        F.timestamp_diff("MICROSECOND", F.col("timestamp"), end).cast("double").alias("length"),
        F.col("next_timestamp").isNotNull().alias("ended"),
    )
    fit = fit_hazards(waits.join(features, "door_id"), Z)
    known = fit.coefficients is not None
    ratios = np.exp(fit.coefficients).tolist() if known else [None] * len(Z)
    errors = fit.errors.tolist() if known else [None] * len(Z)
    rows = [(name, ratio, error, fit.waits, fit.events) for name, ratio, error in zip(METRIC_COLUMNS, ratios, errors)]
    return gaps.sparkSession.createDataFrame(
        rows, "feature string, hazard_ratio double, standard_error double, waits long, events long"
    )


def incident_hazard_factors(spark: SparkSession, root: str) -> DataFrame:
    """Hazard ratios of the behaviour metrics, from the waits between incidents."""
    gaps = incident_gaps(read_raw(spark, root, "incident_events"))
    return hazard_factors(gaps, standardized_behavior_features(spark, root))
