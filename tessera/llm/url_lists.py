"""Checks captured URLs against lists whose entries come and go.

An entry names a domain (``example.org``, which covers its subdomains) or a path under
one host (``example.org/forum``).  Dated additions and removals of an entry become
validity intervals.  A capture is judged by the entries that were valid when it was
fetched, whatever the list says today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(rule, valid) from changes (rule, category, listed, changed_at).

    ``listed`` true adds the rule to the category at that time, false removes it.
    ``valid`` is the array of (category, from, to) in which the rule was listed; ``to``
    is null while it still is.  Of changes at the same time, a removal wins.  Rows with
    a null rule, category, listed or time are no changes.
    """
    clean = (changes.select(F.lower(F.trim(F.regexp_replace("rule", r"^\.|/+$", ""))).alias("rule"), "category", "listed", "changed_at")
             .where("rule is not null and category is not null and listed is not null and changed_at is not null")
             .groupBy("rule", "category", "changed_at").agg(F.min("listed").alias("listed")))
    later = Window.partitionBy("rule", "category").orderBy("changed_at")
    spans = clean.withColumn("until", F.lead("changed_at").over(later)).where("listed")
    return spans.groupBy("rule").agg(F.collect_list(F.struct("category", F.col("changed_at").alias("from"), F.col("until").alias("to"))).alias("valid"))


def url_rules(url: Column) -> Column:
    """Every rule that could cover a URL: its host, the domains above it, and each path under the host."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    address = F.regexp_replace(rest, r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_replace(F.substring_index(address, "/", 1), r"^.*@", ""), r":\d*$|\.$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.slice(F.split(F.lower(address), "/"), 2, F.length(address) + 1), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    return F.array_distinct(F.concat(domains, F.when(F.size(steps) > 0, paths).otherwise(F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Adds ``blocked``, and the ``rule`` and ``category`` that block, to every capture.

    Of several valid rules the longest counts, then the first rule and category in code
    point order.  A capture without a URL or time is not blocked.  The result has one
    row per input row, repeated rows included; input columns named like the three new
    ones are replaced.
    """
    rules = entry_intervals(changes).select(F.col("rule").alias("__rule"), "valid")
    # Each pair of URL and time is judged once, however often it was captured.
    pairs = captures.select(F.col(url_col).alias("__url"), F.col(time_col).alias("__time")).dropna().distinct()
    asked = pairs.withColumn("__rule", F.explode(url_rules(F.col("__url"))))
    valid = F.filter("valid", lambda v: (v["from"] <= F.col("__time")) & (v["to"].isNull() | (v["to"] > F.col("__time"))))
    hits = (asked.join(rules, "__rule").withColumn("category", F.array_min(F.transform(valid, lambda v: v["category"])))
            .where("category is not null"))
    verdict = hits.groupBy("__url", "__time").agg(F.min(F.struct((-F.length("__rule")).alias("size"), F.col("__rule").alias("rule"), "category")).alias("__hit"))
    kept = captures.drop("blocked", "rule", "category")
    return (kept.join(verdict, (F.col(url_col) == F.col("__url")) & (F.col(time_col) == F.col("__time")), "left")
            .select(*(F.col(f"`{c}`") for c in kept.columns), F.col("__hit").isNotNull().alias("blocked"),
                    F.col("__hit.rule").alias("rule"), F.col("__hit.category").alias("category")))
