"""Declared schemas, validated reads and the feature-role description."""

from tessera.sources.roles import FeatureSpec
from tessera.sources.tables import (
    GRID_SCHEMA,
    INTAKE_SCHEMA,
    PREDICTION_SCHEMA,
    RECORD_SCHEMA,
    ROLES_SCHEMA,
    SchemaMismatchError,
    read_csv_table,
    read_table,
)

__all__ = [
    "FeatureSpec",
    "GRID_SCHEMA",
    "INTAKE_SCHEMA",
    "PREDICTION_SCHEMA",
    "RECORD_SCHEMA",
    "ROLES_SCHEMA",
    "SchemaMismatchError",
    "read_csv_table",
    "read_table",
]
