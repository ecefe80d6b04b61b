"""Declarative data-quality checks per network-day, and the publish gate.

The checks are compiled into two aggregates over Silver:

* day metrics: rows, exact distinct sensors, NULL counts and range violations,
  grouped by network-day (map-side combined, so the shuffle is tiny);
* duplicate keys: rows grouped by (network-day, sensor_id, timestamp), then the
  keys held by two or more rows counted per day.

Their results meet a calendar of every network-day, so a day with no Silver rows
is still reported (and fails volume and coverage). Every rule yields a result
row; nothing stops at the first failure.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake import spec
from emberlake.operators.sizing import bounded_broadcast

RESULT_COLUMNS = ("position", "check_name", "subject", "observed", "passed", "message")


@dataclass(frozen=True)
class Rule:
    """One declarative check. ``lo``/``hi`` are range bounds or volume factors; ``hi`` of a coverage check is how many sensors may be missing."""

    position: int
    kind: str
    subject: str
    lo: float | None = None
    hi: float | None = None
    violation: str | None = None


def _num(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def rules_from_table(quality_rules: DataFrame) -> list[Rule]:
    """Read the rule table (a small configuration table) in report order."""
    rows = quality_rules.select("position", "rule_kind", "subject", "lo", "hi", "violation").collect()
    return sorted(
        (Rule(int(r["position"]), r["rule_kind"], r["subject"], _num(r["lo"]), _num(r["hi"]), r["violation"]) for r in rows),
        key=lambda r: r.position,
    )


def default_rules() -> list[Rule]:
    """The sensor preset: volume, required columns, ranges, unique keys, coverage."""
    rules = [Rule(1, "volume_min", "reading_count", lo=0.8), Rule(2, "volume_max", "reading_count", hi=1.2)]
    for c in spec.REQUIRED_COLUMNS:
        rules.append(Rule(len(rules) + 1, "required", c))
    for c, (lo, hi) in spec.MEASURE_RANGES.items():
        rules.append(Rule(len(rules) + 1, "range", c, lo=lo, hi=hi, violation=_violation_text(c, lo, hi)))
    rules.append(Rule(len(rules) + 1, "unique", ",".join(spec.READING_KEY)))
    rules.append(Rule(len(rules) + 1, "coverage", "sensor_id"))
    return rules


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(x)


def _violation_text(c: str, lo, hi) -> str:
    parts = ([f"{c} < {_fmt(lo)}"] if lo is not None else []) + ([f"{c} > {_fmt(hi)}"] if hi is not None else [])
    return " OR ".join(parts)


def range_violation(rule: Rule) -> Column:
    """True on a row breaking a range rule: outside [lo, hi]; NaN and infinities always; NULL never."""
    v = F.col(rule.subject)
    if rule.lo is None and rule.hi is None:
        return F.coalesce(F.expr(rule.violation), F.lit(False)) if rule.violation else F.lit(False)
    bad = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    if rule.lo is not None:
        bad = bad | (v < F.lit(rule.lo))
    if rule.hi is not None:
        bad = bad | (v > F.lit(rule.hi))
    return v.isNotNull() & bad


def _metric_name(rule: Rule) -> str:
    return {"required": "null_", "range": "bad_", "unique": "repeated_"}[rule.kind] + rule.subject.replace(",", "_")


def day_metrics(silver: DataFrame, rules: list[Rule], by=spec.DAY_KEY) -> DataFrame:
    """Per group of ``by``: row_count, sensor_count, null_<c>, bad_<c> and repeated_<key>.

    Only what ``rules`` ask for is computed; in particular, rows meet on a whole
    key only for a ``unique`` rule."""
    by = list(by)
    aggs = [F.count("*").alias("row_count"), F.count_distinct(next((r.subject for r in rules if r.kind == "coverage"), "sensor_id")).alias("sensor_count")]
    for r in rules:
        if r.kind == "required":
            aggs.append(F.count_if(F.col(r.subject).isNull()).alias(_metric_name(r)))
        elif r.kind == "range":
            aggs.append(F.count_if(range_violation(r)).alias(_metric_name(r)))
    metrics = silver.groupBy(*by).agg(*aggs)
    for r in (r for r in rules if r.kind == "unique"):
        repeated = silver.groupBy(*by, *r.subject.split(",")).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
        metrics = metrics.join(repeated.groupBy(*by).agg(F.count("*").alias(_metric_name(r))), by, "left")
    return metrics


def quality_profile(silver: DataFrame, days: DataFrame, rules: list[Rule] | None = None, by=spec.DAY_KEY) -> DataFrame:
    """One wide row per calendar day of ``days``: volume, sensors, NULL counts, range violations.

    ``days`` carries ``expected_sensor_count`` and ``fetch_interval_seconds``;
    days without Silver rows show zeros.
    """
    rules = default_rules() if rules is None else rules
    by = list(by)
    metrics = day_metrics(silver, rules, by)
    names = ["row_count", "sensor_count"] + [_metric_name(r) for r in rules if r.kind in ("required", "range")] + [_metric_name(r) for r in rules if r.kind == "unique"]
    joined = days.join(metrics, by, "left")
    return joined.select(
        *days.columns,
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
    )


def _result(rule: Rule, observed: Column, passed: Column, message: Column) -> Column:
    return F.struct(
        F.lit(rule.position).cast("int").alias("position"),
        F.lit(rule.kind).alias("check_name"),
        F.lit(rule.subject).alias("subject"),
        observed.cast("long").alias("observed"),
        passed.alias("passed"),
        message.alias("message"),
    )


def _volume_expected() -> Column:
    return F.col("expected_sensor_count") * F.lit(float(spec.SECONDS_PER_DAY)) / F.col("fetch_interval_seconds")


def rule_result(rule: Rule) -> Column:
    """The result struct of ``rule`` over a quality-profile row.

    Every message reads "<subject>: <what was counted> <observed>, allowed <limit>".
    """
    none = F.lit(0).cast("long")
    if rule.kind == "volume_min":
        n, what, limit = F.col("row_count"), "rows", F.floor(_volume_expected() * F.lit(rule.lo if rule.lo is not None else 0.8)).cast("long")
        ok, bound = n >= limit, "at least"
    elif rule.kind == "volume_max":
        n, what, limit = F.col("row_count"), "rows", F.floor(_volume_expected() * F.lit(rule.hi if rule.hi is not None else 1.2)).cast("long")
        ok, bound = n <= limit, "at most"
    elif rule.kind == "coverage":
        n, what, limit = F.col("sensor_count"), "distinct values", F.col("expected_sensor_count") - F.lit(int(rule.hi or 0))
        ok, bound = n >= limit, "at least"
    elif rule.kind in ("required", "range", "unique"):
        text = rule.violation or _violation_text(rule.subject, rule.lo, rule.hi)
        what = {"required": "NULLs", "range": f"rows with {text}", "unique": "repeated keys"}[rule.kind]
        n, limit, bound = F.col(_metric_name(rule)), none, "at most"
        ok = n == 0
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    message = F.concat(F.lit(f"{rule.subject}: {what} "), n.cast("string"), F.lit(f", allowed {bound} "), limit.cast("string"))
    return _result(rule, n, ok, message)


def with_results(profile: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``results``: one struct per rule, in position order."""
    return profile.withColumn("results", F.array(*[rule_result(r) for r in sorted(rules, key=lambda r: r.position)]))


def quality_report(silver: DataFrame, days: DataFrame, rules: list[Rule] | None = None, by=spec.DAY_KEY) -> DataFrame:
    """One row per calendar day and rule: observed count, pass/fail and a message."""
    rules = default_rules() if rules is None else rules
    scored = with_results(quality_profile(silver, days, rules, by), rules)
    return scored.select(*by, expand_results())


def expand_results() -> Column:
    """One row per element of ``results``.

    The array always holds every rule, so the outer form gives the same rows;
    it also keeps the optimizer from inferring a filter over the whole results
    expression, whose constraint set grows exponentially with the rule count.
    """
    return F.inline_outer("results")


def gate_from_results(scored: DataFrame, by=spec.DAY_KEY) -> DataFrame:
    """Per day: passed when every rule passed, the issue count, and failure messages in position order."""
    failed = F.filter("results", lambda r: ~r["passed"])
    return scored.select(
        *by,
        F.forall("results", lambda r: r["passed"]).alias("passed"),
        F.size(failed).cast("int").alias("issue_count"),
        F.transform(failed, lambda r: r["message"]).alias("failures"),
    )


def quality_gate(silver: DataFrame, days: DataFrame, rules: list[Rule] | None = None, by=spec.DAY_KEY) -> DataFrame:
    """Per day of ``days``: whether its Silver may be published."""
    rules = default_rules() if rules is None else rules
    return gate_from_results(with_results(quality_profile(silver, days, rules, by), rules), by)


def gate_from_report(report: DataFrame, by=spec.DAY_KEY) -> DataFrame:
    """The gate computed from stored report rows (one row per day and rule)."""
    by = list(by)
    ordered = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.struct("position", "message"))))
    return report.groupBy(*by).agg(
        F.bool_and("passed").alias("passed"),
        F.count_if(~F.col("passed")).cast("int").alias("issue_count"),
        F.transform(ordered, lambda s: s["message"]).alias("failures"),
    )


class QualityGateError(RuntimeError):
    """Raised in strict mode when any day fails its checks."""


def enforce_gate(gate: DataFrame, by=spec.DAY_KEY) -> None:
    """Strict mode: raise naming each failing day, its issue count and every message."""
    failing = gate.where(~F.col("passed")).orderBy(*by).collect()
    if not failing:
        return
    lines = []
    for row in failing:
        day = " ".join(f"{c}={row[c]}" for c in by)
        lines.append(f"{day} may not be published, rules broken: {row['issue_count']}")
        lines.extend(f"    {m}" for m in row["failures"])
    raise QualityGateError("\n".join(lines))


def passing_days(gate: DataFrame, by=spec.DAY_KEY) -> DataFrame:
    """The days that passed, as a key-only table."""
    return gate.where(F.col("passed")).select(*by)


def gated(silver: DataFrame, gate: DataFrame, by=spec.DAY_KEY) -> DataFrame:
    """Silver rows of passing days only (a semi join; the day table is broadcast under a bound)."""
    return silver.join(bounded_broadcast(passing_days(gate, by)), list(by), "left_semi")


def check_rows(report: DataFrame, *kinds: str) -> DataFrame:
    """Report rows of the given check kinds."""
    return report.where(F.col("check_name").isin(*kinds))


def duplicate_key_listing(silver: DataFrame, by=spec.DAY_KEY, key=spec.READING_KEY) -> DataFrame:
    """Repeated (sensor_id, timestamp) keys per day, with copies and distinct measure variants.

    Exact copies collapse map-side in the first aggregate; a NULL sensor groups
    as one value and NULL equals NULL when comparing variants.
    """
    by, key = list(by), list(key)
    payload = [*spec.MEASURE_DECIMALS, "wildfire_risk", "latitude", "longitude"]
    per_variant = silver.groupBy(*by, *key, *payload).agg(F.count("*").alias("n"))
    return (
        per_variant.groupBy(*by, *key)
        .agg(F.sum("n").cast("long").alias("copies"), F.count("*").cast("long").alias("variants"))
        .where(F.col("copies") > 1)
    )
