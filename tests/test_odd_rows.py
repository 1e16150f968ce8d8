"""Jobs on the small table copy with NULLs, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import preparation_jobs
from tessera.sources import SchemaMismatchError, read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def test_prepare_keeps_one_row_per_key_without_gaps(spark, odd):
    out = preparation_jobs.prepare_records(spark, odd)
    raw = read_table(spark, odd, "heart_records")
    assert out.count() == raw.select("record_id").distinct().count()
    assert out.select("record_id").distinct().count() == out.count()
    nulls = out.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in out.columns if c != "num"]).collect()[0]
    assert all(v == 0 for v in nulls.asDict().values())


def test_quarantine_keeps_every_good_row(spark, odd):
    good = preparation_jobs.load_records(spark, odd)
    raw = read_table(spark, odd, "heart_records")
    assert good.count() <= raw.count()
    assert good.where(F.col("record_id").isNull()).count() == 0


def test_declared_schema_is_enforced(spark, odd):
    from pyspark.sql import types as T
    wrong = T.StructType([T.StructField("record_id", T.StringType())])
    with pytest.raises(SchemaMismatchError):
        read_table(spark, odd, "heart_records", wrong)


def test_csv_round_trip(spark, data_dir, tmp_path):
    from tessera.operators.cleaning import nan_to_null_all
    from tessera.sources import RECORD_SCHEMA, read_csv_table

    src = read_table(spark, os.path.join(data_dir, "sf0.001"), "heart_records")
    fmt = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    target = str(tmp_path / "records_csv")
    # The writer trims spaces by default; the stored values keep theirs.
    src.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").options(**fmt).csv(target)
    back = read_csv_table(spark, target, RECORD_SCHEMA, **fmt)
    assert back.where("problem is not null").count() == 0
    back, src = back.drop("problem"), nan_to_null_all(src)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_columns_follow_the_header_and_bad_rows_are_told(spark, tmp_path):
    # Made-up rows: swapped columns, a word in a number column, a short line, NaN and an empty field.
    from pyspark.sql import types as T

    from tessera.sources import read_csv_table

    (tmp_path / "a.csv").write_text('chol,age,note\n200,55,"a ""b"", c\nd"\nhigh,60,x\n210\nNaN,61,\n')
    rows = read_csv_table(spark, str(tmp_path), T.StructType.fromDDL("age double, chol double, note string"))
    got = {(r.age, r.chol, r.note) for r in rows.where("problem is null").collect()}
    assert got == {(55.0, 200.0, 'a "b", c\nd'), (61.0, None, None)}
    assert {r.problem for r in rows.where("problem is not null").collect()} == {"chol is not double", "wrong number of fields"}
    with pytest.raises(SchemaMismatchError):
        read_csv_table(spark, str(tmp_path), T.StructType.fromDDL("thalch double"))
