"""Declared schemas, sensor lists, required columns and keys of the door tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, D, T = StringType(), IntegerType(), DoubleType(), TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_LOG_HEAD = [
    ("timestamp", T),
    ("door_id", S),
    ("door_type", S),
    ("usage_scenario", S),
    ("motor_command", S),
    ("encoder_position", I),
    ("encoder_speed", D),
]

# Sensor flag columns of each operation log, in their declared order.
PEDESTRIAN_FLAGS = [
    "motion_radar_detected",
    "pir_presence_detected",
    "presence_ir_active",
    "pressure_mat_activated",
    "safety_photocell_blocked",
    "infrared_curtain_triggered",
]
INDUSTRIAL_FLAGS = [
    "industrial_radar_detected",
    "inductive_loop_triggered",
    "photoelectric_barrier_blocked",
    "infrared_curtain_triggered",
    "bottom_sensitive_edge_triggered",
    "anti_fall_triggered",
]
GARAGE_FLAGS = ["safety_photocell_blocked", "sensitive_edge_triggered"]

# The behaviour metrics count every flag of each log; the anomaly features pick flags
# by keyword, which for the garage log finds only the photocell.
BEHAVIOR_FLAGS = {
    "pedestrian": PEDESTRIAN_FLAGS,
    "industrial": INDUSTRIAL_FLAGS,
    "garage": GARAGE_FLAGS,
}
ANOMALY_FLAGS = {
    "pedestrian": PEDESTRIAN_FLAGS,
    "industrial": INDUSTRIAL_FLAGS,
    "garage": ["safety_photocell_blocked"],
}

SCHEMAS: dict[str, StructType] = {
    "pedestrian_operations_log": _struct(
        *_LOG_HEAD,
        ("cycle_counter", I),
        ("motor_torque", D),
        ("vibration_level", D),
        ("motor_temperature", D),
        ("emergency_stop_activated", I),
        *[(f, I) for f in PEDESTRIAN_FLAGS],
    ),
    "industrial_operations_log": _struct(
        *_LOG_HEAD,
        ("cycle_counter", I),
        ("motor_current", D),
        ("motor_torque", D),
        ("vibration_level", D),
        ("motor_temperature", D),
        ("emergency_stop_activated", I),
        *[(f, I) for f in INDUSTRIAL_FLAGS],
    ),
    "garage_operations_log": _struct(
        *_LOG_HEAD,
        ("motor_torque", D),
        ("motor_temperature", D),
        ("emergency_stop_activated", I),
        *[(f, I) for f in GARAGE_FLAGS],
    ),
    "incident_events": _struct(
        ("incident_id", S),
        ("timestamp", T),
        ("door_id", S),
        ("country_id", S),
        ("alert_type_id", S),
        ("door_type", S),
        ("usage_scenario", S),
        ("installation_environment", S),
    ),
    "doors_registry": _struct(
        ("door_id", S),
        ("country_id", S),
        ("country_name", S),
        ("door_type", S),
        ("usage_scenario", S),
        ("installation_environment", S),
        ("customer_type", S),
        ("context_criticality_id", S),
    ),
    "maintenance_history": _struct(
        ("door_id", S),
        ("last_maintenance_date", T),
        ("maintenance_type", S),
        ("number_of_past_failures", I),
        ("days_since_last_failure", I),
        ("days_to_next_failure", D),
        ("failed_next_30_days", S),
    ),
    "context_criticality": _struct(
        ("context_criticality_id", S),
        ("customer_type", S),
        ("environment_type", S),
        ("criticality_level", S),
        ("sla_category", S),
    ),
    "alert_types": _struct(
        ("alert_type_id", S),
        ("alert_type", S),
        ("description", S),
        ("technical_severity", S),
        ("potential_operational_impact", S),
        ("safety_related", S),
    ),
    "door_type_usage_catalog": _struct(
        ("door_type", S),
        ("usage_scenario", S),
        ("installation_environment", S),
        ("criticality_level", S),
        ("operational_complexity", S),
        ("maintenance_intensity", S),
        ("estimated_cycles_day", I),
    ),
    "installed_base": _struct(
        ("country_id", S),
        ("country_name", S),
        ("door_type", S),
        ("usage_scenario", S),
        ("installation_environment", S),
        ("installed_doors", I),
        ("customer_type", S),
    ),
    "risk_factors": _struct(
        ("risk_factor_id", S),
        ("risk_factor", S),
        ("description", S),
        ("door_type", S),
        ("usage_scenario", S),
        ("risk_dimension", S),
    ),
}

# Log family name -> raw table name.
LOG_TABLES = {
    "pedestrian": "pedestrian_operations_log",
    "industrial": "industrial_operations_log",
    "garage": "garage_operations_log",
}
LOG_FAMILIES = list(LOG_TABLES)

# Every column of the stacked telemetry table, in order.
TELEMETRY_COLUMNS: list[tuple[str, object]] = [
    ("log_family", S),
    ("timestamp", T),
    ("door_id", S),
    ("door_type", S),
    ("usage_scenario", S),
    ("motor_command", S),
    ("encoder_position", I),
    ("encoder_speed", D),
    ("cycle_counter", I),
    ("motor_current", D),
    ("motor_torque", D),
    ("vibration_level", D),
    ("motor_temperature", D),
    ("emergency_stop_activated", I),
    ("motion_radar_detected", I),
    ("pir_presence_detected", I),
    ("presence_ir_active", I),
    ("pressure_mat_activated", I),
    ("safety_photocell_blocked", I),
    ("infrared_curtain_triggered", I),
    ("industrial_radar_detected", I),
    ("inductive_loop_triggered", I),
    ("photoelectric_barrier_blocked", I),
    ("bottom_sensitive_edge_triggered", I),
    ("anti_fall_triggered", I),
    ("sensitive_edge_triggered", I),
]

# Columns that must be present for a row to be kept by the ingest.
REQUIRED: dict[str, list[str]] = {
    "pedestrian_operations_log": ["timestamp", "door_id"],
    "industrial_operations_log": ["timestamp", "door_id"],
    "garage_operations_log": ["timestamp", "door_id"],
    "incident_events": ["incident_id", "timestamp", "door_id", "alert_type_id"],
    "doors_registry": ["door_id", "country_id", "door_type"],
    "maintenance_history": ["door_id", "last_maintenance_date", "maintenance_type"],
    "context_criticality": ["context_criticality_id"],
    "alert_types": ["alert_type_id"],
    "door_type_usage_catalog": ["door_type", "usage_scenario", "installation_environment"],
    "installed_base": ["country_id", "door_type", "usage_scenario", "installation_environment"],
    "risk_factors": ["risk_factor_id"],
}

# Declared keys; the logs have none.
KEYS: dict[str, list[str]] = {
    "incident_events": ["incident_id"],
    "doors_registry": ["door_id"],
    "maintenance_history": ["door_id"],
    "context_criticality": ["context_criticality_id"],
    "alert_types": ["alert_type_id"],
    "door_type_usage_catalog": ["door_type", "usage_scenario", "installation_environment"],
    "installed_base": ["country_id", "door_type", "usage_scenario", "installation_environment"],
    "risk_factors": ["risk_factor_id"],
}

RAW_TABLES = list(SCHEMAS)
