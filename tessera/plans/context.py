"""Shared set-up of the model jobs: prepared rows, split, folds, grids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import features as fam
from tessera.plans.prepare import N_SPLITS, PreparedRecords, holdout_design, prepare
from tessera.sources import FeatureSpec, read_table

HOLDOUT = fam.HOLDOUT  # context id of the train/test split; folds are 0..n_splits-1


@dataclass
class Study:
    prepared: PreparedRecords
    design: DataFrame
    label: str

    @property
    def spec(self) -> FeatureSpec:
        return self.prepared.spec

    @property
    def key(self) -> str:
        return self.spec.key

    @property
    def run_dir(self) -> str:
        return self.prepared.run_dir

    def family(self, family: str, n_bins: int = 5) -> DataFrame:
        """Holdout rows prepared for ``family`` with training-row statistics."""
        return fam.prepare_family(self.design, self.spec, family, n_bins=n_bins)

    def parts(self) -> DataFrame:
        """All rows with the ``part`` they are predicted in: their fold, or ``HOLDOUT`` for test rows."""
        return fam.as_parts(self.design)

    def contexts(self, with_holdout: bool = True, with_folds: bool = True) -> DataFrame:
        held = [HOLDOUT] * with_holdout + list(range(N_SPLITS)) * with_folds
        return fam.held_out_contexts(self.parts(), held)

    def family_in_contexts(self, family: str, ctx: DataFrame, n_bins: int = 5) -> DataFrame:
        """Rows of every context prepared with statistics of that context's training rows."""
        return fam.prepare_family(ctx, self.spec, family, ["ctx"], F.col("role") == "train", n_bins)


SEVERITY_LABEL = "severity_level"


def study(spark: SparkSession, tables_dir: str, job: str, label: str | None = None) -> Study:
    """Prepared rows and their split.  ``label`` may be ``SEVERITY_LABEL``: the
    severity column itself, with a missing severity read as 0."""
    p = prepare(spark, tables_dir, job)
    p.preparation.require_values()
    lab = label or p.spec.label
    records = p.records
    if lab == SEVERITY_LABEL:
        records = records.withColumn(lab, F.coalesce(F.col(p.spec.severity), F.lit(0)).cast("int"))
    if lab not in records.columns:
        raise ValueError(f"unknown label {lab}")
    return Study(p, holdout_design(p, lab, records=records), lab)


def grid(spark: SparkSession, tables_dir: str, model: str) -> list[dict]:
    """The search-grid rows of one model, in grid order (a fixed, small table)."""
    rows = (read_table(spark, tables_dir, "search_grid").where(F.col("model") == model)
            .orderBy("grid_index").collect())
    return [r.asDict() for r in rows]
