from __future__ import annotations

import re

from encore.llm import urls

SITES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("net/fr/", "block")]
URLS = [
    "http://a.example.com/en/1", "https://WWW.Example.com/en/x?y#z", "http://example.com/EN/1", "http://example.com",
    "http://notexample.com/en/", "http://x.net/es/1", "http://x.net/es", "http://net/fr/?q", "http://x.net?/es/",
    "ftp://b.org/a://c.com/", "no scheme", "", None, "://com/", "http://my.casino.org/", "http://x.org/Free-VIAGRA",
    "http://x.org/casinos", "http://com:80/", "http://a.com/\nen", "http://é.example.com/en/é", "http://x.net/fr/" + "a" * 100_000,
]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    best = ("", None)
    for rule, verdict in SITES:
        h, slash, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p) \
                and len(rule) > len(best[0]):
            best = (rule, verdict)
    return host, path, best if best[0] else None


def test_longest_site_rule_wins_and_words_decide_the_rest(spark):
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)] * 2, "page_id long, url string, host string")
    rows = urls.judge_urls(df).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        host, path, best = expected(URLS[r["page_id"]])
        assert (r["host"], r["path"]) == (host, path)
        assert r["rule"] == (best[0] if best else None), URLS[r["page_id"]]
        spam = not best and re.search(r"(?i)(^|[^0-9a-z])(casinos?|viagra)([^0-9a-z]|$)", host + path)
        assert r["verdict"] == (best[1] if best else "block" if spam else "allow"), URLS[r["page_id"]]


# Invented addresses.
SPAM = ["adult-x.example.net/en/1", "www.adults.example.org", "nude-pics.example.org", "a.org/adult-videos/3",
        "sports-betting.example.org", "m.free-bets.example.org", "a.org/Free_Bets", "freebets.example.org",
        "a.org/x/online-casinos.html", "jackpots.example.org", "www.cheap-pills.example.org", "a.org/canadian-pharmacy",
        "onlinepharmacy.example.org", "a.org/cialis", "ads-track.example.org/en", "ads.example.org", "adtracker.example.org",
        "click-tracking.example.org", "spam-farm.example.org", "spammers.example.org", "link-farm.example.org"]
FINE = ["a.org/young-adult-books", "adult-education.example.org/a", "adult.learning.example.org", "anti-spam.example.org",
        "gamblers-anonymous.example.org", "a.org/sports-betting-law", "a.org/generic-drugs",
        "a.org/how-to-stop-spam", "a.org/you-bet", "essex.example.org", "alphabet.example.org", "pharmacy.example.org",
        "track.example.org", "tracking.example.org/parcel", "a.org/ads", "farm.example.org", "a.org/cheap/pills-of-wisdom",
        "roads.example.org", "a.org/x?casino"]


def test_words_of_spam_sites_block_their_forms_and_spare_other_uses(spark):
    df = spark.createDataFrame([(u, f"https://{u}") for u in SPAM + FINE], "page_id string, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(df).collect()}
    assert got == dict.fromkeys(SPAM, "block") | dict.fromkeys(FINE, "allow")


def test_rules_are_filed_under_their_rarest_literal():
    rule = urls.site_rule("block", "example.com/en/ab")
    assert rule.literals == ("example", "com", "en")  # ab may go on in a url, so it is no whole token
    buckets, always = urls.rule_index([rule, urls.Rule("x", "block", ())], {"example": 5, "com": 9, "en": 2})
    assert [e["token"] for b in buckets for e in b] == ["en"] and [e["pattern"] for e in always] == ["x"]


def test_judging_needs_no_shuffle_and_takes_an_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string")
    out = urls.judge_urls(df)
    assert out.count() == 0
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
