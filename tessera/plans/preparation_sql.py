"""Reference SQL (DuckDB dialect) for the preparation, split and profile jobs over
the clinical record tables; the tests compare each with the job of the same name."""

CONTINUOUS = ["age", "trestbps", "chol", "thalch", "oldpeak"]
CATEGORICAL = ["sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal"]
FEATURES = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalch", "exang", "oldpeak", "slope",
            "ca", "thal"]
ZERO_CODED = ["trestbps", "chol"]


def _clean(c: str) -> str:
    if c in ZERO_CODED:
        return f"nullif(case when isnan({c}) then null else {c} end, 0)"
    if c in CONTINUOUS or c == "ca":
        return f"case when isnan({c}) then null else {c} end"
    return c


def _text(c: str) -> str:
    return f"cast({c} as varchar)"


DISTINCT_CTE = (
    "d as (select " + ", ".join(["record_id", *[f"{_clean(c)} as {c}" for c in FEATURES], "num"])
    + " from (select distinct on (record_id) * from heart_records))"
)

MEDIANS_CTE = "med as (select " + ", ".join(f"median({c}) as {c}" for c in CONTINUOUS) + " from d)"

MODES_CTE = ", ".join(
    f"mode_{c} as (select {c} as v from d where {c} is not null group by {c} order by count(*) desc, {c} limit 1)"
    for c in CATEGORICAL)

DICTIONARY_CTE = "dict as (" + " union all ".join(
    f"select '{c}' as column_name, {_text(c)} as value, "
    f"cast(row_number() over (order by {c}) - 1 as integer) as code "
    f"from (select distinct {c} from d where {c} is not null)" for c in CATEGORICAL) + ")"


def _filled(c: str) -> str:
    if c in CONTINUOUS:
        return f"coalesce(d.{c}, (select {c} from med))"
    return f"coalesce(d.{c}, (select v from mode_{c}))"


FILLED_CTE = "f as (select d.record_id, " + ", ".join(f"{_filled(c)} as {c}" for c in FEATURES) + ", d.num from d)"


def _coded(c: str) -> str:
    if c in CONTINUOUS:
        return f"cast(f.{c} as double) as {c}"
    return (f"(select code from dict where column_name = '{c}' and value = {_text('f.' + c)}) as {c}")


PREPARED_CTE = ("prepared as (select f.record_id, " + ", ".join(_coded(c) for c in FEATURES)
                + ", f.num, cast(case when f.num > 0 then 1 else 0 end as integer) as target from f)")

BASE = "with " + ", ".join([DISTINCT_CTE, MEDIANS_CTE, MODES_CTE, DICTIONARY_CTE, FILLED_CTE, PREPARED_CTE])


def _split_cte(strata: str, name: str = "design") -> str:
    part = f"partition by {strata}" if strata else ""
    return f""", ranked_{name} as (
  select p.*, row_number() over ({part} order by md5('42:' || cast(record_id as varchar)), record_id) - 1 as rk,
         count(*) over ({part}) as nc from prepared p),
q_{name} as (select *, greatest(1, cast(floor(0.2::double * nc) as bigint)) as quota from ranked_{name}),
{name} as (
  select *, case when rk < quota then 'test' else 'train' end as split,
         case when rk >= quota then cast(
           case when rk - quota < ((nc - quota) % 5) * ((nc - quota) // 5 + 1)
                then (rk - quota) // ((nc - quota) // 5 + 1)
                else ((nc - quota) % 5) + (rk - quota - ((nc - quota) % 5) * ((nc - quota) // 5 + 1))
                     // greatest((nc - quota) // 5, 1) end as integer) end as fold
  from q_{name})"""


DESIGN = BASE + _split_cte("target")

PREPARE_RECORDS_SQL = BASE + " select record_id, " + ", ".join(
    f"round({c}, 9) as {c}" if c in CONTINUOUS else c for c in FEATURES) + ", num, target from prepared"

SPLIT_STRATIFIED_SQL = DESIGN + " select record_id, target, split from design"

SPLIT_PLAIN_SQL = BASE + _split_cte("", "plain") + " select record_id, target, split from plain"

KFOLD_STRATIFIED_SQL = DESIGN + " select record_id, target, fold from design where split = 'train'"

KFOLD_PLAIN_SQL = DESIGN + """,
t as (select record_id, target, row_number() over (order by md5('42:' || cast(record_id as varchar)), record_id) - 1
        as rk, count(*) over () as nc from design where split = 'train')
select record_id, target, cast(case when rk < (nc % 5) * (nc // 5 + 1) then rk // (nc // 5 + 1)
       else (nc % 5) + (rk - (nc % 5) * (nc // 5 + 1)) // greatest(nc // 5, 1) end as integer) as fold from t
"""

FOLD_MEMBERSHIP_SQL = DESIGN + """
select cast(f.f as integer) as fold, record_id, case when design.fold = f.f then 'validate' else 'train' end as role
from design cross join range(0, 5) f(f) where split = 'train'
"""

CLASS_BALANCE_SQL = DESIGN + """,
g as (select 'all' as group_name, target from design
      union all select split, target from design
      union all select 'fold_' || cast(fold as varchar), target from design where fold is not null),
c as (select group_name, target, count(*) as n from g group by group_name, target)
select group_name, target, n, round(n / sum(n) over (partition by group_name), 9) as share from c
"""

SCALER_STATS_SQL = DESIGN + ", tr as (select * from design where split = 'train') " + " union all ".join(
    f"select '{c}' as feature, round(avg(cast({c} as double)), 9) as mean, "
    f"round(case when min({c}) = max({c}) then 1.0 else stddev_pop(cast({c} as double)) end, 9) as std, "
    f"round(cast(min({c}) as double), 9) as min, round(cast(max({c}) as double), 9) as max from tr"
    for c in FEATURES)

BIN_EDGES_UNIFORM_SQL = DESIGN + ", tr as (select * from design where split = 'train') " + " union all ".join(
    f"select '{c}' as feature, cast(i.i as integer) as edge_index, "
    f"round(case when i.i = 5 then max({c}) else min({c}) + i.i * ((max({c}) - min({c})) / 5.0) end, 9) as edge "
    f"from tr cross join range(0, 6) i(i) group by i.i" for c in CONTINUOUS)

BIN_EDGES_QUANTILE_SQL = DESIGN + ", tr as (select * from design where split = 'train'), e as (" + " union all ".join(
    f"select distinct '{c}' as feature, "
    f"unnest(quantile_cont({c}, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) as edge from tr" for c in CONTINUOUS) + """)
select feature, cast(row_number() over (partition by feature order by edge) - 1 as integer) as edge_index,
       round(edge, 9) as edge from (select distinct feature, edge from e)
"""

NB_PRIORS_SQL = DESIGN + """
select target as class, count(*) as n, round(count(*) / sum(count(*)) over (), 9) as prior
from design where split = 'train' group by target
"""

IMPUTE_MEDIAN_SQL = "with " + DISTINCT_CTE + ", " + MEDIANS_CTE + " select record_id, " + ", ".join(
    f"round(coalesce(d.{c}, (select {c} from med)), 9) as {c}" for c in CONTINUOUS) + " from d"

IMPUTE_MODE_SQL = "with " + DISTINCT_CTE + ", " + MODES_CTE + " select record_id, " + ", ".join(
    f"coalesce(d.{c}, (select v from mode_{c})) as {c}" for c in CATEGORICAL) + " from d"

CATEGORY_DICTIONARY_SQL = "with " + DISTINCT_CTE + ", " + DICTIONARY_CTE + " select * from dict"

ENCODE_CATEGORICALS_SQL = "with " + DISTINCT_CTE + ", " + DICTIONARY_CTE + " select intake_id, " + ", ".join(
    f"(select code from dict where column_name = '{c}' and value = cast(i.{c} as varchar)) as {c}"
    for c in CATEGORICAL) + " from intake_records i"

BINARIZE_TARGET_SQL = """
select record_id, num, cast(case when num > 0 then 1 else 0 end as integer) as target from heart_records
"""

ZERO_TO_NULL_SQL = """
select record_id, nullif(case when isnan(trestbps) then null else trestbps end, 0) as trestbps,
       nullif(case when isnan(chol) then null else chol end, 0) as chol from heart_records
"""

GROUP_IMPURITY_SQL = """
with d as (select distinct on (record_id) dataset, num from heart_records),
g as (select dataset, count(*) as n, sum(case when num > 0 then 1 else 0 end) / count(*) as p1 from d group by dataset)
select dataset, n, round(1 - (1 - p1) * (1 - p1) - p1 * p1, 9) as gini,
       round(-((case when p1 < 1 then (1 - p1) * log2(1 - p1) else 0 end)
              + (case when p1 > 0 then p1 * log2(p1) else 0 end)), 9) as entropy
from g
"""

DRIFT_BY_MONTH_SQL = """
with d as (select distinct on (record_id) * from heart_records)
select dataset, cast(date_trunc('month', recorded_at at time zone 'UTC') as date) as visit_month, count(*) as n,
       round(avg(case when num > 0 then 1.0::double else 0.0::double end), 9) as positive_rate,
       round(avg(case when chol is null or isnan(chol) or chol = 0 then 1.0::double else 0.0::double end), 9)
         as chol_missing_rate,
       round(avg(case when isnan(age) then null else age end), 9) as mean_age
from d group by all
"""
