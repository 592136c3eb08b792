"""Stub rules: validation, compilation into one expression, and interception.

A rule matches when its method list is null or holds the request method
(case ignored) and its URL pattern finds a match anywhere in the URL, or
finds none when ``negate`` is set. The matching rule with the smallest
``priority`` wins.

The rule table is configuration: it is validated first, then compiled into
a single ``CASE WHEN`` expression with literal patterns, so each pattern is
compiled once per task and no request is joined against the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.sizing import broadcast_if_small

# HTTP methods a rule may name.
KNOWN_METHODS = ("GET", "HEAD", "POST", "PUT", "PATCH", "DELETE", "OPTIONS", "CONNECT", "TRACE")

# Rules are compiled into one expression; a table larger than this is refused.
MAX_RULES = 10_000


class InvalidRulesError(ValueError):
    """Raised before any request is read when the rule table has errors."""


@dataclass(frozen=True)
class Rule:
    priority: int
    name: str
    url_regex: str
    methods: tuple[str, ...] | None
    negate: bool
    status_code: int


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per rule with ``methods_norm`` and the first error found, if any.

    Errors, checked in order: ``bad_regex`` (the pattern does not compile in
    the regex engine that matches it), ``duplicate_priority``, ``bad_method``.
    """
    compiles = F.expr("try_reflect('java.util.regex.Pattern', 'matches', url_regex, '')").isNotNull()
    dup = F.count(F.lit(1)).over(Window.partitionBy("priority")) > 1
    bad_method = F.coalesce(
        F.exists("methods", lambda m: ~F.coalesce(F.upper(m).isin(*KNOWN_METHODS), F.lit(False))), F.lit(False)
    )
    error = (
        F.when(F.col("url_regex").isNull() | ~compiles, F.lit("bad_regex"))
        .when(dup, F.lit("duplicate_priority"))
        .when(bad_method, F.lit("bad_method"))
    )
    return rules.select(
        "priority",
        "name",
        F.array_sort(F.array_distinct(F.transform("methods", F.upper))).alias("methods_norm"),
        error.alias("error"),
    )


def load_rules(rules: DataFrame) -> list[Rule]:
    """Validate the rule table and bring it to the driver for compilation, in one bounded read.

    Raises ``InvalidRulesError`` if the table is larger than ``MAX_RULES`` or
    any rule has an error, so routing jobs stop before reading requests.
    """
    checked = validate_rules(rules).select("priority", "name", "error")
    rows = (
        rules.select(
            "priority", "name", "url_regex",
            F.array_sort(F.array_distinct(F.transform("methods", F.upper))).alias("methods"),
            F.coalesce("negate", F.lit(False)).alias("negate"), "status_code",
        )
        .join(checked, ["priority", "name"], "left")
        .limit(MAX_RULES + 1)
        .collect()
    )
    if len(rows) > MAX_RULES:
        raise InvalidRulesError(f"more than {MAX_RULES} rules")
    bad = [r for r in rows if r["error"] is not None]
    if bad:
        detail = ", ".join(f"{r['priority']}/{r['name']}: {r['error']}" for r in bad)
        raise InvalidRulesError(f"invalid intercept rules: {detail}")
    out = [
        Rule(r["priority"], r["name"], r["url_regex"], None if r["methods"] is None else tuple(r["methods"]),
             bool(r["negate"]), r["status_code"])
        for r in rows
    ]
    return sorted(out, key=lambda r: r.priority)


def _matches(rule: Rule, url: Column, method: Column) -> Column:
    found = url.rlike(rule.url_regex)
    hit = ~found if rule.negate else found
    if rule.methods is not None:
        hit = F.upper(method).isin(*rule.methods) & hit
    return hit


def winning_priority(rules: list[Rule], url: Column, method: Column) -> Column:
    """Priority of the first matching rule in priority order, else null."""
    expr = None
    for rule in rules:
        cond = F.coalesce(_matches(rule, url, method), F.lit(False))
        expr = F.when(cond, F.lit(rule.priority)) if expr is None else expr.when(cond, F.lit(rule.priority))
    return F.lit(None).cast("int") if expr is None else expr.otherwise(F.lit(None).cast("int"))


def rule_status(rules: list[Rule], priority: Column) -> Column:
    """Canned status code of the rule with ``priority``."""
    expr = None
    for rule in rules:
        cond = priority == F.lit(rule.priority)
        expr = F.when(cond, F.lit(rule.status_code)) if expr is None else expr.when(cond, F.lit(rule.status_code))
    return F.lit(None).cast("int") if expr is None else expr.otherwise(F.lit(None).cast("int"))


def intercept(requests: DataFrame, rules_df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Requests of interception-enabled instances that a rule answers, with the rule's response.

    Needs ``url``, ``method`` and ``interceptions_enabled``; the canned
    response is attached by a join on the winning priority, which broadcasts
    the rules' responses only if they are small.
    """
    matched = requests.withColumn("priority", winning_priority(rules, F.col("url"), F.col("method"))).where(
        F.col("interceptions_enabled") & F.col("priority").isNotNull()
    )
    canned = broadcast_if_small(
        rules_df.select(
            "priority",
            F.col("name").alias("rule_name"),
            F.col("status_code").alias("rule_status_code"),
            F.col("response_headers").alias("rule_headers"),
            F.col("response_body").alias("rule_body"),
        )
    )
    return matched.join(canned, "priority", "inner")
