"""Reference SQL (DuckDB dialect) for the prediction-run evaluation jobs.

Each constant states, over the same tables registered as views, what the job of
the same name returns; the tests compare the two.  Doubles are rounded to nine
places like the jobs' output.
"""

ACCURACY_SQL = """
select run_id, count(*) as n,
       round(avg(case when prediction = label then 1.0::double else 0.0::double end), 9) as accuracy
from model_predictions where prediction is not null group by run_id
"""

_COUNTS = """
with p as (select run_id, label, prediction from model_predictions where prediction is not null),
classes as (select distinct run_id, label as class from p union select distinct run_id, prediction from p)
"""

CONFUSION_MATRIX_SQL = _COUNTS + """
select a.run_id, a.class as label, b.class as prediction,
       (select count(*) from p where p.run_id = a.run_id and p.label = a.class and p.prediction = b.class) as n
from classes a join classes b on a.run_id = b.run_id
"""

_ERRORS = _COUNTS + """,
errors as (
  select c.run_id, c.class,
         count(*) filter (where p.label = c.class and p.prediction = c.class) as tp,
         count(*) filter (where p.prediction = c.class and p.label <> c.class) as fp,
         count(*) filter (where p.label = c.class and p.prediction <> c.class) as fn,
         count(*) filter (where p.label = c.class) as support
  from classes c join p on p.run_id = c.run_id group by c.run_id, c.class),
scores as (
  select *, case when tp + fp = 0 then 0.0 else tp / (tp + fp) end as prec,
            case when tp + fn = 0 then 0.0 else tp / (tp + fn) end as rec from errors),
scores2 as (select *, case when prec + rec = 0 then 0.0 else 2 * prec * rec / (prec + rec) end as f from scores)
"""

CLASS_ERROR_COUNTS_SQL = _ERRORS + """
select run_id, class, tp, fp, fn, support from errors
"""


def _averaged(metric: str, expr: str, micro: str) -> str:
    return _ERRORS + f"""
select run_id, 'binary' as average, round(coalesce(max(case when class = 1 then {expr} end), 0.0), 9) as {metric}
from scores2 group by run_id
union all
select run_id, 'macro', round(avg({expr}), 9) from scores2 group by run_id
union all
select run_id, 'micro', round({micro}, 9) from scores2 group by run_id
union all
select run_id, 'class_' || cast(class as varchar), round({expr}, 9) from scores2
"""


PRECISION_SQL = _averaged("precision", "prec",
                          "case when sum(tp) + sum(fp) = 0 then 0.0 else sum(tp) / (sum(tp) + sum(fp)) end")
RECALL_SQL = _averaged("recall", "rec",
                       "case when sum(tp) + sum(fn) = 0 then 0.0 else sum(tp) / (sum(tp) + sum(fn)) end")

F1_SQL = _ERRORS + """,
micro as (
  select run_id,
         case when sum(tp) + sum(fp) = 0 then 0.0 else sum(tp) / (sum(tp) + sum(fp)) end as mp,
         case when sum(tp) + sum(fn) = 0 then 0.0 else sum(tp) / (sum(tp) + sum(fn)) end as mr
  from scores2 group by run_id)
select run_id, 'binary' as average, round(coalesce(max(case when class = 1 then f end), 0.0), 9) as f1
from scores2 group by run_id
union all
select run_id, 'macro', round(avg(f), 9) from scores2 group by run_id
union all
select run_id, 'micro', round(case when mp + mr = 0 then 0.0 else 2 * mp * mr / (mp + mr) end, 9) from micro
union all
select run_id, 'class_' || cast(class as varchar), round(f, 9) from scores2
"""

CLASSIFICATION_REPORT_SQL = _ERRORS + """,
micro as (
  select run_id, sum(tp) / sum(support) as acc,
         case when sum(tp) + sum(fp) = 0 then 0.0 else sum(tp) / (sum(tp) + sum(fp)) end as mp,
         case when sum(tp) + sum(fn) = 0 then 0.0 else sum(tp) / (sum(tp) + sum(fn)) end as mr,
         avg(prec) as ap, avg(rec) as ar, avg(f) as af, sum(support) as total
  from scores2 group by run_id)
select run_id, cast(class as varchar) as row_name, round(prec, 9) as precision, round(rec, 9) as recall,
       round(f, 9) as f1, support from scores2
union all select run_id, 'accuracy', null, null, round(acc, 9), total from micro
union all select run_id, 'macro avg', round(ap, 9), round(ar, 9), round(af, 9), total from micro
union all select run_id, 'micro avg', round(mp, 9), round(mr, 9),
       round(case when mp + mr = 0 then 0.0 else 2 * mp * mr / (mp + mr) end, 9), total from micro
"""

SELECT_BEST_SQL = """
with acc as (
  select model, config_id, count(*) as n,
         avg(case when prediction = label then 1.0::double else 0.0::double end) as accuracy
  from model_predictions
  where fold is null and task = 'target' and prediction is not null group by model, config_id),
ranked as (
  select acc.*, row_number() over (partition by acc.model
                                   order by accuracy desc, g.grid_index asc nulls last, acc.config_id) as r
  from acc left join search_grid g using (config_id))
select model, config_id, round(accuracy, 9) as accuracy, n from ranked where r = 1
"""

PREDICTION_AGREEMENT_SQL = """
with p as (select run_id, record_id, label, prediction from model_predictions
           where fold is null and task = 'target' and prediction is not null)
select a.run_id as run_a, b.run_id as run_b, count(*) as n,
       round(avg(case when a.prediction = b.prediction then 1.0::double else 0.0::double end), 9) as agreement,
       round(avg(case when a.prediction = a.label and b.prediction = a.label then 1.0::double
                      else 0.0::double end), 9) as both_right
from p a join p b on a.record_id = b.record_id and a.run_id < b.run_id
group by a.run_id, b.run_id
"""

SCORE_CORRELATION_SQL = """
with p as (select run_id, record_id, fold, score from model_predictions where score is not null),
pairs as (
  select a.run_id as run_a, b.run_id as run_b, count(*) as n, covar_pop(a.score, b.score) as c,
         stddev_pop(a.score) as sa, stddev_pop(b.score) as sb
  from p a join p b on a.record_id = b.record_id and a.run_id < b.run_id and a.fold is not distinct from b.fold
  group by a.run_id, b.run_id)
select run_a, run_b, n, round(case when sa = 0 or sb = 0 then null else c / (sa * sb) end, 9) as r
from pairs where n >= 2
"""

SCORE_HISTOGRAM_SQL = """
with s as (select run_id, label, score from model_predictions where score is not null),
r as (select run_id, label, min(score) as lo, max(score) as hi from s group by run_id, label),
e as (select r.*, b.bin, case when b.bin + 1 = 20 then hi else lo + (b.bin + 1) * ((hi - lo) / 20.0) end as upper,
             lo + b.bin * ((hi - lo) / 20.0) as lower
      from r cross join range(0, 20) b(bin)),
binned as (
  select s.run_id, s.label,
         (select count(*) from range(1, 20) i(i) where r.lo + i.i * ((r.hi - r.lo) / 20.0) <= s.score) as bin
  from s join r using (run_id, label)),
counts as (select run_id, label, bin, count(*) as n from binned group by all)
select e.run_id, e.label, cast(e.bin as integer) as bin, round(e.lower, 9) as bin_low,
       round(e.upper, 9) as bin_high, coalesce(c.n, 0) as n
from e left join counts c on c.run_id = e.run_id and c.label = e.label and c.bin = e.bin
"""

MODEL_LEADERBOARD_SQL = """
with p as (select * from model_predictions where task = 'target' and prediction is not null),
h as (select config_id, label, prediction from p where fold is null),
classes as (select distinct config_id, label as class from h union select distinct config_id, prediction from h),
e as (
  select c.config_id, c.class,
         count(*) filter (where h.label = c.class and h.prediction = c.class) as tp,
         count(*) filter (where h.prediction = c.class and h.label <> c.class) as fp,
         count(*) filter (where h.label = c.class and h.prediction <> c.class) as fn,
         count(*) filter (where h.label = c.class) as support
  from classes c join h using (config_id) group by c.config_id, c.class),
s as (select *, case when tp + fp = 0 then 0.0 else tp / (tp + fp) end as pr,
             case when tp + fn = 0 then 0.0 else tp / (tp + fn) end as rc from e),
s2 as (select *, case when pr + rc = 0 then 0.0 else 2 * pr * rc / (pr + rc) end as f from s),
hold as (select config_id, sum(tp) / sum(support) as acc, avg(pr) as mp, avg(rc) as mr, avg(f) as mf
         from s2 group by config_id),
folds as (select config_id, fold, avg(case when prediction = label then 1.0::double else 0.0::double end) as a
          from p where fold is not null group by config_id, fold),
cv as (select config_id, avg(a) as cv_mean, stddev_pop(a) as cv_std from folds group by config_id),
cfg as (select distinct config_id, model from p),
board as (select cfg.config_id, cfg.model, hold.acc as test_accuracy, hold.mp as macro_precision,
                 hold.mr as macro_recall, hold.mf as macro_f1, cv.cv_mean, cv.cv_std
          from cfg left join hold using (config_id) left join cv using (config_id))
select config_id, model, round(test_accuracy, 9) as test_accuracy, round(macro_precision, 9) as macro_precision,
       round(macro_recall, 9) as macro_recall, round(macro_f1, 9) as macro_f1, round(cv_mean, 9) as cv_mean,
       round(cv_std, 9) as cv_std,
       cast(rank() over (order by test_accuracy desc nulls last) as integer) as rank
from board
"""

METRICS_BY_SITE_SQL = """
with sites as (select distinct record_id, first(dataset) as dataset from heart_records group by record_id),
h as (select p.run_id, s.dataset, p.label, p.prediction from model_predictions p join sites s using (record_id)
      where p.fold is null and p.prediction is not null),
classes as (select distinct run_id, dataset, label as class from h
            union select distinct run_id, dataset, prediction from h),
e as (
  select c.run_id, c.dataset, c.class,
         count(*) filter (where h.label = c.class and h.prediction = c.class) as tp,
         count(*) filter (where h.prediction = c.class and h.label <> c.class) as fp,
         count(*) filter (where h.label = c.class and h.prediction <> c.class) as fn,
         count(*) filter (where h.label = c.class) as support
  from classes c join h using (run_id, dataset) group by c.run_id, c.dataset, c.class),
s as (select *, case when tp + fp = 0 then 0.0 else tp / (tp + fp) end as pr,
             case when tp + fn = 0 then 0.0 else tp / (tp + fn) end as rc from e),
s2 as (select *, case when pr + rc = 0 then 0.0 else 2 * pr * rc / (pr + rc) end as f from s)
select run_id, dataset, cast(sum(support) as bigint) as n, round(sum(tp) / sum(support), 9) as accuracy,
       round(avg(f), 9) as macro_f1
from s2 group by run_id, dataset
"""

_BINARY_PROBA = """
with p as (select run_id, model, label, proba from model_predictions
           where task = 'target' and proba is not null and label is not null)
"""

THRESHOLD_SWEEP_SQL = _BINARY_PROBA + """,
t as (select cast(round(i * 0.05, 2) as double) as threshold from range(1, 20) r(i)),
c as (
  select p.run_id, p.model, t.threshold,
         count(*) filter (where p.proba >= t.threshold and p.label = 1) as tp,
         count(*) filter (where p.proba >= t.threshold and p.label <> 1) as fp,
         count(*) filter (where p.proba < t.threshold and p.label = 1) as fn,
         count(*) filter (where p.proba < t.threshold and p.label <> 1) as tn
  from p cross join t group by p.run_id, p.model, t.threshold),
s as (select *, case when tp + fp = 0 then 0.0 else tp / (tp + fp) end as pr,
             case when tp + fn = 0 then 0.0 else tp / (tp + fn) end as rc from c)
select run_id, model, threshold, tp, fp, fn, tn, round(pr, 9) as precision, round(rc, 9) as recall,
       round(case when pr + rc = 0 then 0.0 else 2 * pr * rc / (pr + rc) end, 9) as f1,
       round((tp + tn) / (tp + fp + fn + tn), 9) as accuracy
from s
"""

CALIBRATION_BY_DECILE_SQL = _BINARY_PROBA + """,
b as (
  select run_id, model, cast(least(floor(least(greatest(proba, 0.0), 1.0) * 10), 9) as integer) as bin,
         count(*) as n, avg(proba) as mean_proba,
         avg(case when label = 1 then 1.0::double else 0.0::double end) as positive_rate
  from p group by all),
g as (select *, positive_rate - mean_proba as gap from b)
select run_id, model, bin, round(bin / 10.0, 9) as bin_low, round((bin + 1) / 10.0, 9) as bin_high, n,
       round(mean_proba, 9) as mean_proba, round(positive_rate, 9) as positive_rate, round(gap, 9) as gap,
       round(sum(n * abs(gap)) over (partition by run_id) / sum(n) over (partition by run_id), 9) as run_ece
from g
"""
