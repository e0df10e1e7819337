"""Verdicts on addresses, against comparing every address with every rule."""

from __future__ import annotations

import random

import duckdb

from emporium.llm import url_filter
from emporium.llm.url_filter import judge_urls, judged_pages, rule_table
from tests.conftest import data_dir
from tests.helpers import as_bag


def _split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    cut = min([path.find(c) for c in "?#" if c in path], default=len(path))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, path[:cut]


def _judge(url, rules, default):
    host, path = _split(url)
    fitting = [
        (len(h) + len(p), len(h), v, h + p)
        for h, p, v in rules
        if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, _, verdict, rule = max(fitting, default=(0, 0, default, None))
    return host, path, rule, verdict


def test_longest_rule_wins(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "CELL_ROWS", 16)
    rng = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "x.b.a.com", "ba.com", "a.b", "b", "com.b", "", "a..com", "a.com."]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "/é", "/a/\U0010ffff", "/b/a/b/c"]
    rules = [(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(40)]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '/x', '?q=/a', '#/a', '/a?b#c'])}" for _ in range(500)]
    urls += [None, "", "com/a", "HTTP://A.Com/A", "x://a.com://b/a", "http://ÀB.com/a", "://", "http://" + "w." * 3000 + "a.com/a"]
    frame = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)] * 2, "id long, url string, rule string, depth string")
    found = judge_urls(frame, rule_table(spark, rules), default="unknown")
    assert found.columns == ["id", "url", "depth", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == 2 * len(urls)
    assert {(r.id, r.host, r.path, r.rule, r.verdict) for r in rows} == {(i, *_judge(u, rules, "unknown")) for i, u in enumerate(urls)}


def test_without_rules_or_rows(spark):
    rules = rule_table(spark, [("com", "/", "block")])
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    assert judge_urls(pages, rules.where("host = 'x'")).first().verdict == "allow"
    assert judge_urls(pages.where("url is null"), rules).count() == 0


def test_pages_match_sql(spark):
    source = str(data_dir() / "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{source}/pages.parquet')")
    expected = con.execute(url_filter.JUDGED_PAGES_SQL).fetchall()
    found = judged_pages(spark, source)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert as_bag(found.collect()) == as_bag(expected)
    assert len({r[3] for r in expected}) > 3


def test_sweep_stays_in_the_jvm(spark):
    plan = judged_pages(spark, str(data_dir() / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [word for word in ("Python", "Arrow", "ExistingRDD", "html") if word in plan]


def test_frequent_host_is_swept_in_several_tasks(spark, monkeypatch):
    """Even where the addresses were joined by host, the sweep deals them anew."""
    monkeypatch.setattr(url_filter, "CELL_ROWS", 16)
    pages = spark.range(2000).selectExpr("concat('http://a.com/', id) AS url")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = judge_urls(pages, rule_table(spark, [("com", "/1", "block")]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    window = plan[plan.index("Window"):]
    assert window[window.index("Exchange"):].startswith("Exchange hashpartitioning(cell#")
