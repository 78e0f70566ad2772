import re

from playtrace.llm.jobs import SITE_RULES
from playtrace.llm.url_rules import judge_urls
from tests.conftest import data_dir

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Invented addresses.
ODD = [
    None, "", "no scheme", "http://", "HTTP://A.NET", "http://net", "x://Example.NET/en/?q", "x://sub.example.net/en/a#b",
    "x://example.net/EN/", "x://badexample.com/de/", "x://example.com/de", "x://a.b.example.com/de/x?y://z", "x://org/fr/",
    "x://a.org/fr/\n/b", "x://.net/", "x://net./", "x://a..org/fr/", "x://a.net?b/", "x://user@b.net:80/", "x://b.org/fr/?://net/",
]


def by_brute_force(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule in RULES:
        name, _, rest = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith("/" + rest):
            fits.append(rule)
    best = max(fits, key=len, default=None)
    return host, path, best, RULES.get(best, "allow")


def judged(spark, pages):
    return {r[0]: tuple(r[1:]) for r in judge_urls(pages, spark.sql(f"SELECT * FROM {SITE_RULES}")).collect()}


def test_odd_addresses(spark):
    pages = spark.createDataFrame([(k, u, "rule", "host") for k, u in enumerate(ODD)], "page_id bigint, url string, rule string, stack string")
    assert judged(spark, pages) == {k: by_brute_force(u) for k, u in enumerate(ODD)}
    assert judged(spark, pages.where("false")) == {}


def test_pages(spark):
    pages = spark.read.parquet(data_dir("sf0.01") + "/pages.parquet")
    assert judged(spark, pages) == {r["page_id"]: by_brute_force(r["url"]) for r in pages.select("page_id", "url").collect()}


def test_without_rules_the_default_holds(spark):
    pages = spark.createDataFrame([(1, "x://a.net/b")], "page_id bigint, url string")
    rules = spark.sql(f"SELECT * FROM {SITE_RULES} WHERE false")
    assert [tuple(r) for r in judge_urls(pages, rules, "block").collect()] == [(1, "a.net", "/b", None, "block")]
