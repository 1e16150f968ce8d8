"""A scorer that was saved and loaded scores intake records as before."""

from tessera.operators.cleaning import CategoryDictionary
from tessera.plans.prepare import Preparation
from tessera.plans.scoring import IntakeScorer
from tessera.sources import FeatureSpec


def test_loaded_scorer_scores_alike(spark, tmp_path):
    spec = FeatureSpec(key="record_id", continuous=("age",), categorical=("fbs", "ca", "sex"), features=("age", "fbs", "ca", "sex"),
                       zero_coded=(), dropped=(), severity="num", label="target")
    # Codes, fill values, weights and records are made up for the test.
    codes = [("fbs", "false", 0), ("fbs", "true", 1), ("ca", "0.0", 0), ("ca", "2.0", 1), ("sex", "Female", 0), ("sex", " Male", 1)]
    table = spark.createDataFrame(codes, "column_name string, value string, code int")
    prep = Preparation(spec, {"age": 54.5}, {"fbs": True, "ca": 2.0, "sex": " Male"}, CategoryDictionary(table))
    ones = {f: 1.0 for f in spec.features}
    scorer = IntakeScorer(spec, prep, {f: 0.1 for f in spec.features}, ones, {"age": 1e-12, "fbs": -2.0, "ca": 1 / 3, "sex": 0.7}, -0.123456789012, 1, 0, codes)
    intake = spark.createDataFrame([(1, 60.0, True, 0.0, "Female"), (2, None, None, None, None), (3, float("nan"), False, 2.0, " Male"), (4, 50.0, True, 1.0, "Female")],
                                   "intake_id long, age double, fbs boolean, ca double, sex string")
    scorer.save(str(tmp_path / "scorer"))
    loaded = IntakeScorer.load(spark, str(tmp_path / "scorer"), spec)
    before, after = (x.transform(intake, "intake_id").orderBy("intake_id").collect() for x in (scorer, loaded))
    assert before == after
    assert [r.prediction is None for r in after] == [False, False, False, True]  # 1.0 was never seen
