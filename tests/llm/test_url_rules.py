"""Verdicts on addresses against plain string comparisons and SQL."""

from charterbase.llm import url_rules

URLS = ["http://a.example.org/es/1", "https://Example.ORG/en/123?x=/es/", "http://org", "http://xorg/", "no scheme",
        None, "", "http://x.com/fr/1#a", "ftp://x.com?/fr/", "http://x.com/de/", "http://x.com:80/de/", "a://b://c.org/",
        "http://b.example.org/en/2", "http://É.COM/fr/\nz", "://org/", "http://example.org/es", "http://.org/"] * 2


def plain(url):
    """The same verdict by trying every rule."""
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    end = min([rest.find(c, cut) for c in "?#" if rest.find(c, cut) >= 0] or [len(rest)])
    path = rest[cut:end]
    fits = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_against_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "mine", 1) for i, u in enumerate(URLS)],
                                  "page_id long, url string, parts string, labels int")
    found = {r.page_id: r for r in url_rules.judged(pages, url_rules.rule_table(spark)).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        r = found[i]
        assert (r.host, r.path, r.rule, r.verdict) == plain(url), url
        assert (r.parts, r.labels) == ("mine", 1)


def test_against_sql(spark, data_dir_01):
    from conftest import duck

    pages = spark.read.parquet(f"{data_dir_01}/pages.parquet")
    found = url_rules.judged(pages, url_rules.rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
    wanted, _ = duck(data_dir_01, url_rules.VERDICTS_SQL, ("pages",))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = url_rules.rule_table(spark)
    assert url_rules.judged(pages.limit(0), rules).count() == 0
    assert url_rules.judged(pages, rules.limit(0)).first().verdict == "allow"
