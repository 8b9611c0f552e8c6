"""The address filter on made-up addresses: the longest listed rule, and what the list teaches about others."""

from netgauge.llm.url_rules import judge_urls, mine_rules

PAGES = "page_id long, url string, host int, rule string, verdict string"
RULES = [("com", "/", "allow"), ("shop.com", "/ads/", "block"), ("www.shop.com", "/ads/", "allow"), ("net", "/ads/", "block")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, 0, "r", "v") for i, u in enumerate(urls)], PAGES)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.page_id: tuple(r)[1:] for r in judge_urls(pages, table).collect()}


def test_longest_listed_rule_wins(spark):
    got = judged(spark, [
        "http://Shop.COM/ads/1?x=://y", "https://www.shop.com/ads/", "ftp://a.b.net/ads/x#y", "http://myshop.com/ads/1",
        "http://com/", "http://shop.com", None, "", "no address", "http://x.net/Ads/", "http://shop.com/ads/", "http://shop.com/ads/",
    ])
    block = ("shop.com/ads/", "block")
    assert got == {
        0: ("shop.com", "/ads/1", *block), 1: ("www.shop.com", "/ads/", "www.shop.com/ads/", "allow"),
        2: ("a.b.net", "/ads/x", "net/ads/", "block"), 3: ("myshop.com", "/ads/1", "com/", "allow"), 4: ("com", "/", "com/", "allow"),
        5: ("shop.com", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("x.net", "/Ads/", None, "allow"), 10: ("shop.com", "/ads/", *block), 11: ("shop.com", "/ads/", *block),
    }


def test_open_addresses_follow_what_the_list_teaches(spark):
    urls = [f"http://site{i}.net/ads/{i}" for i in range(30)] + [f"http://site{i}.com/news/{i}" for i in range(30)]
    got = judged(spark, [*urls, "http://other.org/ads/7", "http://other.org/news/7", "http://other.org/7"])
    assert [got[i][2:] for i in (60, 61, 62)] == [(None, "block"), (None, "allow"), (None, "allow")]


def test_mined_rules_match_counts_of_all_combinations(spark):
    # Made-up parts: "b" alone decides, so no combination with "b" is kept for it.
    rows = [(["a", "b"], "block")] * 20 + [(["a", "c"], "allow")] * 15 + [(["c", "d"], "block")] * 5 + [(["d"], "allow")]
    rules = mine_rules(spark.createDataFrame(rows, "parts array<string>, verdict string"), 0.1, 0.75).collect()
    got = {(tuple(r.parts), r.verdict, round(r.confidence, 3), round(r.support, 3)) for r in rules}
    assert got == {(("b",), "block", 1.0, 0.488), (("c",), "allow", 0.75, 0.366), (("a", "c"), "allow", 1.0, 0.366),
                   (("d",), "block", 0.833, 0.122), (("c", "d"), "block", 1.0, 0.122)}


def test_no_pages(spark):
    assert judged(spark, []) == {}
