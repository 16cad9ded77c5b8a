import random

from routewise.llm.queries import URL_RULES
from routewise.llm.url_rules import judge_urls


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:]
    return host, path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]


def plain_verdict(url, rules):
    host, path = parts(url)
    fits = [(h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_matches_a_plain_search(spark):
    pick = random.Random(5).choice
    hosts = ["example.org", "WWW.Example.org", "example.com", "a.b.example.org", "notexample.org", "org", "x.net", "example.org-x.com", ""]
    paths = ["", "/", "/es/1", "/en/12", "/en/2?q=/es/", "/de/3#a", "/fr/", "?x", "#y/es/"]
    urls = [None, "", "no scheme/es/", "http://", "a://b://c/d", "http://line\nbreak.org/es/"]
    urls += [f"http://{pick(hosts)}{pick(paths)}" for _ in range(500)] + ["https://example.org/es/same"] * 200
    pages = spark.createDataFrame([(i, u, "html", "x") for i, u in enumerate(urls)], "page_id long, url string, html string, key string")
    found = judge_urls(pages, URL_RULES).collect()
    assert {tuple(row) for row in found} == {(i, *plain_verdict(u, URL_RULES)) for i, u in enumerate(urls)}
    assert len(found) == len(urls)


def test_many_nested_rules(spark):
    pick = random.Random(6).choice
    rules = {}
    for _ in range(300):
        host = ".".join(pick("abc") * pick([1, 2]) for _ in range(pick([1, 2, 3])))
        rules[host, "/" + "".join(pick("xy/") for _ in range(pick([0, 1, 3])))] = pick(["allow", "block"])
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{'.'.join(pick('abc') * pick([1, 2]) for _ in range(4))}/{''.join(pick('xy/') for _ in range(5))}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in judge_urls(pages, rules).collect():
        _, _, rule, _ = plain_verdict(urls[row.page_id], rules)
        assert len(row.rule or "") == len(rule or "")


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, URL_RULES).collect() == []
    assert judge_urls(spark.createDataFrame([(1, "a://b/")], pages.schema), []).first().verdict == "allow"
