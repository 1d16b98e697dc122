from orderlens.llm.url_filter import judge_urls


def test_the_longest_rule_decides(spark):
    urls = [
        "http://A.example.NET/en/1?x=1",
        "http://example.net/de/1",
        "x://notexample.net/en/",
        "http://example.net",
        "http://example.com/de/#a",
        "http://myorg/fr/",
        "http://a.org/fr/?q",
        None,
        "no scheme/net/",
        "http://h.net?a=/b",
        "http://a.net/x://b.com/",
    ]
    pages = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(urls)], "page_id long, url string, note string, host string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    rules = ["example.net/en/", "net/", "net/", None, "example.com/de/", None, "org/fr/", None, None, None, "net/"]
    assert [rows[i].rule for i in range(len(urls))] == rules
    assert [(rows[i].host, rows[i].path) for i in (0, 3, 7, 8, 9)] == [("a.example.net", "/en/1"), ("example.net", ""), ("", ""), ("", ""), ("h.net", "")]
    assert {rows[i].verdict for i in (1, 2, 4, 10)} == {"block"} and {rows[i].verdict for i in (0, 6)} == {"allow"}
    assert all(r.verdict in ("allow", "block") and r.note == "kept" for r in rows.values())


def test_trees_extend_what_the_rules_say(spark):
    urls = [(i, f"http://h{i % 7}.shop.net/{'9' * 30}{i}?a=1&b=2&c=3") for i in range(60)]
    urls += [(100 + i, f"http://h{i % 7}.example.net/en/page") for i in range(60)]
    urls += [(300, f"http://x.shop.com/{'9' * 32}?a=1&b=2&c=3"), (301, "http://h1.example.com/en/page")]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()}
    assert (found[300], found[301]) == ("block", "allow")


def test_without_examples_the_rest_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages).collect()] == ["allow"]
    assert judge_urls(pages.limit(0)).count() == 0


def test_verdicts_on_sites_kept_out_of_training(spark):
    """Made-up sites: even ones have plain addresses, odd ones addresses of digits and parameters; rules name the first 40."""
    form = lambda site, k: f"http://s{site}.com/news/{'story' * (k % 3 + 1)}" if site % 2 == 0 else f"http://s{site}.com/{k * 7919 + 10**9}?a={k}&b=1"
    sites = range(10, 90)
    rules = tuple((("allow", "block")[i % 2], f"s{i}.com/") for i in sites if i < 50)
    pages = spark.createDataFrame([(i * 100 + k, form(i, k)) for i in sites for k in range(8)], "page_id long, url string")
    unseen = [r for r in judge_urls(pages, rules=rules).collect() if r.rule is None]
    right = sum(r.verdict == ("allow", "block")[r.page_id // 100 % 2] for r in unseen)
    assert len(unseen) == 320 and right / len(unseen) > 0.95


def test_a_rule_on_one_path_does_not_block_its_site(spark):
    """Made-up addresses that differ only in site and path."""
    urls = [(i * 1000 + k, f"http://{site}.com/{path}/{k}") for i, (site, path) in enumerate([("aaa", "de"), ("aaa", "en"), ("bbb", "en"), ("bbb", "de")]) for k in range(100, 160)]
    more = [(9000 + k, f"http://bbb.com/en/{k}") for k in range(200, 400)]
    rules = (("block", "aaa.com/de/"), ("allow", "bbb.com/en/"))
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(urls + more, "page_id long, url string"), rules=rules).collect()}
    assert {found[1000 + k] for k in range(100, 160)} == {"allow"}
