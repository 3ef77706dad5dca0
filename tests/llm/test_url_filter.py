"""URL verdicts on pages made up for the test."""

from pyrolink.llm import url_filter

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_rules_and_words(spark):
    pages = {
        "https://www.example.net/en/1": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTP://WWW.Example.NET/EN/1?a=://b/": ("www.example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://net?x": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
    }
    rows = [(i, u, "<p>green garden tools and free casino games</p>", "x") for i, u in enumerate(pages)]
    garden = [(100 + i, f"http://greengarden{'' if i % 2 else 'tools'}.com/shop/{i}", None, "x") for i in range(20)]
    casino = [(200 + i, f"http://{'free' if i % 2 else 'my'}casino{i % 5 * 'games'}.com/win/{i}", None, "x") for i in range(10)]
    frame = spark.createDataFrame(rows + garden + casino, "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in url_filter.judge(frame, RULES).collect()}
    assert len(found) == frame.count()
    for i, wanted in enumerate(pages.values()):
        r = found[i]
        assert (r.host, r.path, r.rule, r.verdict) == wanted
    assert all(found[i].verdict == "allow" for i in range(100, 120))
    assert all(found[i].verdict == "block" for i in range(200, 210))


def test_likeliest_words():
    known = {"green": 5, "garden": 5, "den": 2, "gar": 1}
    assert url_filter._split("greengarden", known, 13) == ["green", "garden"]
    assert url_filter._split("xygreen", known, 13)[-1] == "green"


def test_very_long_host(spark):
    host = "greengarden" * 9000 + "casino"
    rows = [(1, f"http://{host}.com/", "<p>green garden casino</p>"), (2, "http://greencasino.com/", None)]
    counts = url_filter.word_counts(spark.createDataFrame(rows, "page_id long, url string, html string"), "html", spark.createDataFrame([], "host string"))
    names = spark.createDataFrame([(host,), ("greencasino",)], "host string")
    words = {r.host: r.words for r in url_filter.segmented(names, counts).collect()}
    assert words == {host: ["green", "garden"] * 9000 + ["casino"], "greencasino": ["green", "casino"]}


def test_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
