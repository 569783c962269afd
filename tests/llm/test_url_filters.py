"""Rules on addresses and what links between addresses make of them."""

from delaycast.llm.url_filters import Rule, canonical_address, filter_urls, page_links

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("block", "com", "/de/")]


def judged(spark, urls, links=()):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    links = spark.createDataFrame(list(links), "from_url string, to_url string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(rows, links, RULES).collect()}


def test_longest_fitting_rule_decides(spark):
    got = judged(spark, [
        "http://A.Example.ORG/es/x?q#f", "http://example.org/es", "http://badexample.org/es/", "https://example.org/en/17", "http://org/", "http://org",
        "http://x.com/de/", "x.com/de/", "", None, "http://x.com?u=http://y.com/de/", "http://x.com/DE/"])
    assert got == {
        0: ("a.example.org", "/es/x", "example.org/es/", "block"), 1: ("example.org", "/es", "org/", "allow"), 2: ("badexample.org", "/es/", "org/", "allow"),
        3: ("example.org", "/en/17", "example.org/en/1", "block"), 4: ("org", "/", "org/", "allow"), 5: ("org", "", None, "allow"),
        6: ("x.com", "/de/", "com/de/", "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("x.com", "", None, "allow"), 11: ("x.com", "/DE/", None, "allow")}


def test_blocks_reach_aliases_over_many_links_but_not_allowed_ones(spark):
    chain = [f"http://n{i}.net/" for i in range(30)]
    urls = [*chain, "http://good.org/", "http://apart.net/", chain[0]]
    links = [*zip(chain[1:], chain), (chain[-1], "http://bad.com/de/"), ("http://good.org/", chain[4]), ("http://apart.net/", "http://other.net/"),
             (None, "http://bad.com/de/"), (chain[3], chain[3]), (chain[1], chain[0])]
    got = judged(spark, urls, links)
    assert all(got[i][2:] == (None, "block") for i in [*range(30), 32])
    assert got[30][2:] == ("org/", "allow") and got[31][2:] == (None, "allow")


def test_no_addresses(spark):
    assert judged(spark, []) == {}


def test_links_in_pages(spark):
    html = """<meta http-equiv="refresh" content="0; url=/new"><LINK href='//b.net/c' rel=canonical><link rel="stylesheet" href="/s.css">"""
    pages = spark.createDataFrame([("https://a.net/x/y", html), ("http://a.net/x", None), (None, html), ("no address", html)], "url string, html string")
    assert {tuple(r) for r in page_links(pages).collect()} == {
        ("https://a.net/x/y", "https://a.net/new"), ("https://a.net/x/y", "https://b.net/c"), ("https://a.net/x/y", "http://a.net/x/y")}
    relative = spark.createDataFrame([("http://a.net", '<link rel="canonical" href="p">'), ("http://a.net/d/e?f/g", '<link rel="canonical" href="p">')], "url string, html string")
    assert {r.to_url for r in page_links(relative).collect()} == {"http://a.net/p", "http://a.net/d/p"}


def test_canonical_address(spark):
    urls = ["https://www.A.net/b/?utm_source=feed#top", "http://m.a.net/b?ref=x", "http://a.net/b", "http://m.net/b?page=2&ref=x"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in rows.select(canonical_address(rows.url)).collect()] == ["http://a.net/b"] * 3 + ["http://m.net/b?page=2"]
