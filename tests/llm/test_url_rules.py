import re

from shelfwise.llm.jobs import SITE_RULES
from shelfwise.llm.url_rules import judge_urls

# Made-up addresses.
URLS = [
    "https://www.example.com/en/1", "http://EXAMPLE.com/en/2?a=/fr/", "https://m.example.com/en", "https://a.b.net/es/", "https://x.net/fr#top",
    "https://notexample.com/en/", "https://site.org/ads/7", "https://site.org", "https://site.com", "http://a.net?u=http://b.com/", "no address", "",
    None, "https://com/", "https://example.com/EN/", "x://y.net/fr/\n/z", "https://www.example.com/en/1",
]


def plain(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "block" if path.startswith("/ads/") else "allow"


def test_verdicts_equal_a_plain_loop(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, SITE_RULES).collect()}
    assert out == {i: plain(u) for i, u in enumerate(URLS)}


def test_no_rules_and_empty_table(spark):
    pages = spark.createDataFrame([(1, URLS[0])], "page_id long, url string")
    assert judge_urls(pages, [], fallback=[]).first().verdict == "allow"
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0
