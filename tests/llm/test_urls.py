from pyspark.sql import functions as F

from chargestream.llm import urls


def brute(url):
    """Host, path, rule and verdict by the rules alone."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in urls.RULES:
        on, under = rule.split("/", 1)
        if (host == on or host.endswith("." + on)) and path.startswith("/" + under):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


# Made-up addresses.
URLS = [
    None, "", "no address", "http://a.example.net/en/1", "HTTP://A.Example.NET/de/1?x=1#y", "http://net/", "http://net", "http://inet/x",
    "http://example.com/de/", "https://b.example.com/de", "https://x.org/fr/a://b", "https://x.org/en/", "//example.net/en/",
    "http://É.NET/ä\nb?q", "http://a..net/x", "ftp://?x", "http://example.net/enx",
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS + URLS[3:5])], "page_id long, url string, host string")
    rules = spark.createDataFrame(urls.RULES, "rule string, verdict string")
    got = urls.judge(pages, rules, spark.createDataFrame([], "a string, b string")).collect()
    assert len(got) == len(URLS) + 2
    for r in got:
        host, path, rule, verdict = brute(r.url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), r.url


def test_decisions_reach_aliases(spark, tmp_path):
    # Made-up pages that name each other.
    canonical = '<link rel="canonical" href="{}">'
    rows = [
        (0, "http://one.com/a", canonical.format("https://two.com/b")),
        (1, "http://two.com/b#top", '<META http-equiv=refresh content="0; url=http://x.net/c">'),
        (2, "http://three.com/a", canonical.format("/b")),
        (3, "http://three.com/b", canonical.format("http://y.net/d")),
        (4, "http://four.com/", canonical.format("http://y.example.net/en/d")),
        (5, "http://y.net/d", canonical.format("http://y.example.net/en/d")),
        (6, "http://five.com/", None),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in urls.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "allow"}


def test_relative_targets(spark):
    # Made-up pages; expected are the addresses that a browser would open.
    page = "http://h.com/a/b/page.html?x=1#top"
    cases = [
        (page, "new.html", "h.com/a/b/new.html"), (page, "./new", "h.com/a/b/new"), (page, "../b", "h.com/a/b"), (page, "..", "h.com/a/"),
        (page, "../../../../c/./d", "h.com/c/d"), (page, "?id=3", "h.com/a/b/page.html?id=3"), (page, "/x/../y", "h.com/y"),
        (page, "//Two.com/z", "two.com/z"), (page, "https://two.com/z/./q?a=../b", "two.com/z/q?a=../b"), (page, "/in?to=http://x.net/", "h.com/in?to=http://x.net/"),
        (page, "go?to=http://x.net/", "h.com/a/b/go?to=http://x.net/"), (page, "#end", None), (page, "mailto:a@h.com", None),
        ("http://h.com", "new.html", "h.com/new.html"), ("http://h.com/", "new.html", "h.com/new.html"),
    ]
    tags = ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">')
    for tag in tags:
        rows = [(url.replace("h.com", f"n{i}.h.com"), tag.format(to)) for i, (url, to, _) in enumerate(cases)]
        got = {r.src.split(".")[0]: r.dst for r in urls.page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
        want = {f"n{i}": a.replace("h.com", f"n{i}.h.com", 1) for i, (_, _, a) in enumerate(cases) if a}
        assert got == want
    based = spark.createDataFrame([(page, '<base href="/other/">' + tags[0].format("new.html"))], "url string, html string")
    assert urls.page_links(based).first().dst == "h.com/other/new.html"


def test_all_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    got = urls.page_verdicts(spark, f"{data_dir}/sf0.01").join(pages, "page_id").collect()
    assert len(got) == pages.count()
    for r in got:
        assert (r.host, r.path, r.rule) == brute(r.url)[:3]
    assert urls.page_links(pages.limit(0)).agg(F.count("*")).first()[0] == 0
