"""Column roles of a labelled table, read from a role table.

A role table lists every column with its role (key, continuous, categorical, drop,
severity, label), whether a stored 0 means "missing", and its position.  Feature
order is the position order; it matters because it breaks ties between equally
good tree splits and fixes the layout of every feature vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FeatureSpec:
    key: str
    continuous: tuple[str, ...]
    categorical: tuple[str, ...]
    zero_coded: tuple[str, ...]
    dropped: tuple[str, ...]
    severity: str | None
    label: str
    # All features in position order, continuous and categorical interleaved.
    features: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("a feature spec needs at least one feature")
        if set(self.features) != set(self.continuous) | set(self.categorical):
            raise ValueError("features must be exactly the continuous and categorical columns")

    @classmethod
    def from_rows(cls, rows: list[tuple[str, str, bool, int]]) -> "FeatureSpec":
        """Build from (column_name, role, zero_means_missing, position) tuples."""
        rows = sorted(rows, key=lambda r: (r[3], r[0]))
        by_role: dict[str, list[str]] = {}
        for name, role, _, _ in rows:
            by_role.setdefault(role, []).append(name)
        keys = by_role.get("key", [])
        labels = by_role.get("label", [])
        severities = by_role.get("severity", [])
        if len(keys) != 1 or len(labels) != 1 or len(severities) > 1:
            raise ValueError("a role table needs exactly one key and one label")
        return cls(
            key=keys[0],
            continuous=tuple(by_role.get("continuous", [])),
            categorical=tuple(by_role.get("categorical", [])),
            zero_coded=tuple(n for n, role, zero, _ in rows if zero and role == "continuous"),
            dropped=tuple(by_role.get("drop", [])),
            severity=severities[0] if severities else None,
            label=labels[0],
            features=tuple(n for n, role, _, _ in rows if role in ("continuous", "categorical")),
        )

    @classmethod
    def from_table(cls, roles: DataFrame) -> "FeatureSpec":
        """Read a role table; it is metadata of one row per column, so collecting it is cheap."""
        rows = roles.select("column_name", "role", "zero_means_missing", "position").collect()
        return cls.from_rows([(r[0], r[1], bool(r[2]), int(r[3])) for r in rows])

    def position(self, feature: str) -> int:
        return self.features.index(feature)
