import random

from matchframe.llm import url_filter as uf

RULES = [uf.Rule("allow", "org"), uf.Rule("block", "example.org", "/es/"), uf.Rule("block", "example.org", "/en/1")]


def test_membership_is_exact_over_the_universe(spark, monkeypatch):
    r = random.Random(1)
    names = [f"host{i}.example" for i in range(900)]
    listed = set(r.sample(names, 150))
    universe = spark.createDataFrame([(n,) for n in names] + [(None,), (names[0],)], "key string")
    chosen = spark.createDataFrame([(n,) for n in listed] + [(None,)], "key string")
    for size, at_hand in ((uf.KEYS_PER_CASCADE, uf.KEYS_AT_HAND), (100, 200)):
        monkeypatch.setattr(uf, "KEYS_PER_CASCADE", size)
        monkeypatch.setattr(uf, "KEYS_AT_HAND", at_hand)
        test = uf.membership(universe, chosen)
        got = {x.key for x in universe.where(test(universe["key"])).collect()}
        assert got == listed
    none = uf.membership(universe, chosen.limit(0))
    assert universe.where(none(universe["key"])).count() == 0


def test_rules_hosts_and_paths(spark):
    urls = [None, "", "no scheme/x", "http://EXAMPLE.org/es/a?x#y", "https://a.example.org/en/12", "x://notexample.org/es/",
            "http://example.org", "http://b.org?q=/", "http://ads.example.com/en/", "http://ok.com/a#b?c",
            "http://a.com/x://b.org/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = [tuple(r)[1:] for r in uf.judge_urls(pages, RULES).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("example.org", "/es/a", "example.org/es/", "block"), ("a.example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/es/", "org/", "allow"), ("example.org", "", None, "allow"), ("b.org", "", None, "allow"),
        ("ads.example.com", "/en/", None, "block"), ("ok.com", "/a", None, "allow"), ("a.com", "/x://b.org/", None, "allow")]
    assert uf.judge_urls(pages.limit(0), RULES).count() == 0
