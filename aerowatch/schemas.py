"""Explicit schemas of the telemetry tables.

Readers always pass these schemas, so no job pays for type inference and a
file with an unexpected layout fails at read time instead of producing a
silently different table.
"""

from __future__ import annotations

READINGS = (
    "id BIGINT, timestamp TIMESTAMP_NTZ, engine_id STRING, reading_type STRING, "
    "value DOUBLE, source_file STRING, received_at TIMESTAMP_NTZ"
)

LABELLED_READINGS = (
    "id BIGINT, timestamp TIMESTAMP_NTZ, engine_id STRING, reading_type STRING, "
    "value DOUBLE, failure INT"
)

ENGINES = (
    "engine_id STRING, aircraft_id STRING, position INT, engine_model STRING, "
    "in_service_since TIMESTAMP_NTZ, remarks STRING"
)

# Limits as delivered: the low and high edges are decimal text.
LIMITS_TEXT = "reading_type STRING, low STRING, high STRING, check_order INT"

# Limits after validation and casting.
LIMITS = "reading_type STRING, low DOUBLE, high DOUBLE, check_order INT"

INPUT_VECTORS = (
    "vector_id BIGINT, engine_id STRING, taken_at TIMESTAMP_NTZ, inputs ARRAY<DOUBLE>"
)

WEIGHT_SETS = "weight_set STRING, weights ARRAY<DOUBLE>, bias DOUBLE"

CSV_LINES = "file_name STRING, line_no BIGINT, line STRING"

# Typed rows parsed from delivered CSV files.
PARSED_READINGS = (
    "file_name STRING, line_no BIGINT, id BIGINT, timestamp TIMESTAMP_NTZ, "
    "engine_id STRING, reading_type STRING, value DOUBLE"
)

PARSED_LABELLED = PARSED_READINGS + ", failure INT"

# The four model features, in the fixed order the model and the neuron use.
FEATURE_CHANNELS = ("voltage", "rotor_speed_rpm", "thrust_newton", "temperature_celsius")

# Default per-channel limits (channel, low, high, check order), as decimal text.
DEFAULT_LIMITS = (
    ("voltage", "290", "350", 1),
    ("rotor_speed_rpm", "1000", "9000", 2),
    ("thrust_newton", "50", "200", 3),
    ("temperature_celsius", "8", "90", 4),
)
