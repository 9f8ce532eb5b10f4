"""Rules and list of the URL filter, on made-up addresses."""

from pyspark.sql import functions as F

from creditscope.llm import tables, url_filter

CASES = [
    ("http://a.example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/17?x=/es/", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://EXAMPLE.ORG/En/17", "example.org", "/En/17", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://org#/x", "org", "", None, "allow"),
    ("http://x.com/fr/", "x.com", "/fr/", "com/fr/", "allow"),
    ("ftp://x.com/de/#a://b", "x.com", "/de/", "com/de/", "block"),
    ("http://ÀB.net/ü", "Àb.net", "/ü", None, "allow"),
    ("https://shop.net/a/?utm_source=f&page=2#top", "shop.net", "/a/", None, "block"),
    ("http://shop.net/a?page=3", "shop.net", "/a", None, "allow"),
    ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def judged(spark, listing):
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(CASES)] + [(0, CASES[0][0], "x")], "page_id long, url string, listed string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(listing, "url string")).collect()
    assert len(found) == len(CASES) + 1
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}


def test_rules_come_first_and_then_the_list(spark):
    listing = [("http://shop.net/a?page=2",), ("http://x.com/fr",), (None,), ("junk",)] + [(f"http://s{k}.net/",) for k in range(500)]
    assert judged(spark, listing) == {k: c[1:] for k, c in enumerate(CASES)}


def test_empty_list(spark):
    assert judged(spark, [])[8][3] == "allow"


def test_every_listed_page_is_found_and_no_other(spark, monkeypatch):
    urls = spark.range(4000).select(F.concat(F.lit("h"), F.col("id")).alias("canonical"), "id")
    listing = urls.filter("id % 3 = 0").select("canonical")
    for limit in (10**6, 0):   # with the filter broadcast, and shuffled
        monkeypatch.setattr(url_filter, "small_side", lambda df, rows: tables.small_side(df, rows, limit))
        found = url_filter.listed(urls, listing)
        assert found.count() == 4000 and found.filter("listed != (id % 3 = 0)").count() == 0
