"""Reference SQL (DuckDB dialect) for the intake jobs that a query can state; the
tests compare each with the job of the same name."""

from tessera.plans.preparation_sql import CATEGORICAL, CONTINUOUS, DISTINCT_CTE, FEATURES, _clean

_PROBS = "[0.0, 0.2, 0.4, 0.6, 0.8, 1.0]"


def _bin(c: str, src: str) -> str:
    if c in CONTINUOUS:
        inner = f"list_slice(edges.{c}, 2, len(edges.{c}) - 1)"
        label = f"case when {src}.{c} is null then null else cast(len(list_filter({inner}, lambda e: e <= {src}.{c})) as varchar) end"
        kind = "continuous"
    else:
        label = f"cast({src}.{c} as varchar)"
        kind = "categorical"
    return f"select '{c}' as feature, '{kind}' as kind, coalesce({label}, 'missing') as bin from {src}, edges"


def _counts(src: str, name: str) -> str:
    return (f"{name} as (select feature, kind, bin, count(*) as n from ("
            + " union all ".join(_bin(c, src) for c in FEATURES) + ") group by all)")


INTAKE_DRIFT_SQL = (
    "with " + DISTINCT_CTE + ", "
    + "i as (select " + ", ".join(f"{_clean(c)} as {c}" for c in FEATURES) + " from intake_records), "
    + "edges as (select " + ", ".join(f"list_sort(list_distinct(quantile_cont({c}, {_PROBS}))) as {c}"
                                     for c in CONTINUOUS) + " from d), "
    + _counts("d", "ref") + ", " + _counts("i", "new") + """,
j as (select coalesce(ref.feature, new.feature) as feature, coalesce(ref.kind, new.kind) as kind,
             coalesce(ref.bin, new.bin) as bin, coalesce(ref.n, 0) as train_n, coalesce(new.n, 0) as intake_n
      from ref full outer join new on ref.feature = new.feature and ref.bin = new.bin),
s as (select *, train_n / sum(train_n) over (partition by feature) as p,
             intake_n / sum(intake_n) over (partition by feature) as q from j),
t as (select *, (q - p) * ln(greatest(q, 1e-4) / greatest(p, 1e-4)) as term from s)
select feature, kind, bin, cast(train_n as bigint) as train_n, cast(intake_n as bigint) as intake_n,
       round(p, 9) as train_share, round(q, 9) as intake_share, round(term, 9) as psi_term,
       round(sum(term) over (partition by feature), 9) as feature_psi
from t
""")

assert set(CATEGORICAL) | set(CONTINUOUS) == set(FEATURES)
