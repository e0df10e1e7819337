"""Allow or block web addresses by rules on hosts and path prefixes.

A rule names a host and the start of a path, and fits that host and all its
subdomains.  With the labels of a host reversed (``com.example``) and the path
behind them, everything a rule fits under its own host is one interval of the
sorted addresses.  Such intervals never cross: one lies within the other or
apart from it.  A single sorted sweep therefore finds the longest fitting rule
of every address from the stack of intervals that are open there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Addresses under one ruled host that are swept together, at least.
CELL_ROWS = 4096
#: Ruled hosts that are sent to every task, at most; more are joined by sorting.
HOSTS_SENT = 50_000
#: Sorts behind every continuation of a text: no UTF-8 text has this byte.
BEHIND = b"\xff"

#: (host, path, verdict) of the rules that pages are judged by.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: The verdicts of ``judged_pages``, by comparing each page with each rule.
JUDGED_PAGES_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
), fitting AS (
    SELECT DISTINCT host, path, rule_host || rule_path AS rule, verdict
    FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
), longest AS (
    SELECT host, path, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
    FROM fitting GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN longest USING (host, path)
"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict), as a table for ``judge_urls``."""
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _cell(number: Column) -> Column:
    return F.concat_ws(" ", number.cast("string"), "under")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each ``url`` by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits an address
    if its host is the rule's or a subdomain of it, and if its path starts
    with the rule's.  The rule with the most characters in host and path
    counts, of equally long ones that with the longer host; of equal rules
    with different verdicts, ``block`` wins.  Rules without a host fit nothing,
    a NULL path is an empty one.

    Returns all rows and columns of ``urls`` with ``host``, ``path``, ``rule``
    (host and path of the rule, NULL if none fits) and ``verdict`` (then
    ``default``); columns that already have these names are replaced.  NULL
    addresses, and those without ``://``, have an empty host and path and fit
    no rule.  Repeated rows stay.
    """
    parsed = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")
    known = rules.select(_ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").where("host <> ''")
    known = known.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    known = known.select(F.array_join(_labels("host"), ".").alias("under"), F.struct("host", "path", "verdict").alias("rule"))
    longest, ruled = known.agg(F.max(F.size(F.split("under", r"\."))), F.countDistinct("under")).first()
    longest = longest or 0

    # An address once for each of its host's endings that a rule could name.
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(longest))), lambda n: F.array_join(F.slice("labels", 1, n), "."))
    places = parsed.select("host", "path").where("host <> ''").distinct().withColumn("labels", _labels("host"))
    places = places.where(F.lit(longest > 0)).select("host", "path", F.explode(parents).alias("under"))

    # A host with many addresses is swept in several cells, each with all rules of the host.
    # A cell is one key of its own: Spark would leave rows that are dealt by host where they are.
    rules_of = known.groupBy("under").agg(F.count("*").alias("rules"))
    cells = F.ceil(F.col("places") / F.greatest("rules", F.lit(CELL_ROWS))).cast("int")
    hosts = places.groupBy("under").agg(F.count("*").alias("places")).join(rules_of, "under").select("under", cells.alias("cells"))
    hosts = F.broadcast(hosts) if ruled <= HOSTS_SENT else hosts
    places = places.join(hosts, "under").withColumn("cell", _cell(F.pmod(F.hash("host", "path"), "cells")))
    known = known.join(hosts, "under").withColumn("number", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))).withColumn("cell", _cell(F.col("number")))

    def event(frame: DataFrame, path: str, step: int, behind: bool = False) -> DataFrame:
        key = F.encode(F.concat("under", path), "UTF-8")
        place = [F.col(c) if c in frame.columns else F.lit(None).cast("string").alias(c) for c in ("host", "path")]
        rule = F.col("rule") if step > 0 else F.lit(None).cast(known.schema["rule"].dataType)
        return frame.select("cell", (F.concat(key, F.lit(BEHIND)) if behind else key).alias("key"), F.lit(step).alias("step"), rule.alias("rule"), *place)

    events = event(known, "rule.path", 1).union(event(known, "rule.path", -1, behind=True)).union(event(places, "path", 0))
    # Rules open before the addresses that equal them.
    order = [F.col("key"), F.desc("step")]
    depth = F.sum("step").over(Window.partitionBy("cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    # The top of the stack is the rule that was last to open at the present depth.
    top = Window.partitionBy("cell", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("depth", depth).withColumn("rule", F.last("rule", ignorenulls=True).over(top))
    fitting = swept.where("host is not null and depth > 0")
    length = F.struct(F.length("rule.host") + F.length("rule.path"), F.length("rule.host"))
    best = fitting.groupBy("host", "path").agg(F.max_by("rule", length).alias("rule"))
    best = best.select("host", "path", F.concat("rule.host", "rule.path").alias("rule"), F.col("rule.verdict").alias("verdict"))
    columns = [c for c in parsed.columns if c not in ("host", "path")]
    judged = parsed.join(best, ["host", "path"], "left")
    return judged.select(*columns, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, source: str) -> DataFrame:
    """The verdict of ``PAGE_RULES`` on every page."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).drop("url")
