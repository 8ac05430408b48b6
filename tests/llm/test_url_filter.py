from pyspark.sql import functions as F

from rigwatch.llm.url_filter import build_cascade, filter_urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"), ("block", "org", "/fr/x")]
URLS = [
    "https://a.example.net/en/1", "https://A.Example.NET/fr/1?x=/en/", "http://net/en/", "http://net", "https://example.com/de/?q",
    "http://notexample.com/de/", "x://www.example.com/DE/", "ftp://a.org/fr/xy", "http://a.org/fr/y#z", "a.org/fr/", "", None, "://", "http://.net/",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
    host, slash, path = rest[:end].partition("/")
    host, path = host.lower(), slash + path
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_equals_plain_rules(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(x, "own") for x in URLS * 2], "url string, rule string")
    found = filter_urls(pages, rules).collect()
    assert sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in found), key=str) == sorted(((x, *plain(x)) for x in URLS * 2), key=str)
    assert {r.verdict for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    cascade = build_cascade(universe.where("key % 7 = 0"), universe)
    assert len(cascade.filters) > 1
    wrong = universe.where(cascade.holds(F.col("key")) != (F.col("key") % 7 == 0))
    assert wrong.count() == 0
