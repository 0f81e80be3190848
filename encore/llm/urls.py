"""URL filters: pattern rules found through their rarest literal token.

Every rule is a regular expression with the literal tokens that each match must contain. The
rule is filed under the one of them that is rarest in the urls at hand. The tokens of a url then
fetch the few rules filed under them, and only those run their expressions. The index is a hash
table inside the query plan, so judging urls needs no shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import url_words
from encore.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ENTRY = "array<array<struct<token:string,named:boolean,size:int,name:string,verdict:string,pattern:string>>>"


@dataclass(frozen=True)
class Rule:
    """`pattern` runs on host and path; `literals` are whole tokens that every match contains.

    Named rules beat unnamed ones; among them the one with the longest name wins.
    """

    pattern: str
    verdict: str
    literals: tuple[str, ...]
    name: str = ""


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and the paths under a prefix: `example.com/en/`."""
    host, slash, path = site.partition("/")
    whole = re.findall(r"[0-9a-z]+", host) + re.findall(r"[0-9A-Za-z]+(?=[^0-9A-Za-z])", slash + path)
    return Rule(r"^(?:[^/]*\.)?" + re.escape(host + slash + path), verdict, tuple(whole), site)


def word_rule(verdict: str, words: str, host_only: bool = False, unless: Sequence[str] = ()) -> Rule:
    """A rule for urls with `words` as tokens in a row, of their host or path or of the host only.

    It leaves hosts alone that have one of the tokens in `unless`.
    """
    tokens = words.split()
    others = rf"(?!(?:[^/]*[^0-9a-z/])?(?:{'|'.join(map(re.escape, unless))})(?:[^0-9a-z]|$))" if unless else ""
    before = "(?:[^/]*[^0-9a-z/])?" if host_only else "(?s:.*[^0-9a-z])?"
    return Rule("(?i)^" + others + before + "[^0-9a-z/]+".join(map(re.escape, tokens)) + "(?:[^0-9a-z]|$)", verdict,
                tuple(tokens))


# Words of gambling, adult, pharmacy, ad tracking and spam sites block a url no site rule decides.
WORD_RULES = tuple(word_rule("block", w) for w in dict.fromkeys(url_words.ANYWHERE)) + tuple(
    word_rule("block", w, host_only=True, unless=url_words.HARMLESS_BESIDE.get(w, ()))
    for w in dict.fromkeys(url_words.IN_HOST))
SITE_RULES = (site_rule("allow", "com/"), site_rule("block", "example.com/en/"),
              site_rule("allow", "www.example.com/en/"), site_rule("block", "net/es/"), site_rule("block", "net/fr/"))
DEFAULT_RULES = SITE_RULES + WORD_RULES


def url_host(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to `?` or `#`; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.translate(address, _UPPER, _LOWER), "[^0-9a-z]+"))


def literal_counts(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many addresses hold each literal token of the rules; one number per literal comes back."""
    literals = sorted({t.lower() for r in rules for t in r.literals})
    found = F.explode(F.filter(url_tokens(F.col("address")), lambda t: t.isin(literals)))
    counted = addresses.select(found.alias("token")).groupBy("token").count().collect() if literals else []
    return {t: 0 for t in literals} | {r["token"]: r["count"] for r in counted}


def rule_index(rules: Sequence[Rule], counts: dict[str, int]) -> tuple[list[list[dict]], list[dict]]:
    """Hash buckets of the rules by their rarest literal, and the rules without any literal."""
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    always = []
    for r in rules:
        token = min((t.lower() for t in r.literals), key=lambda t: (counts[t], t), default="")
        entry = {"token": token, "named": bool(r.name), "size": len(r.name), "name": r.name, "verdict": r.verdict,
                 "pattern": r.pattern}
        (buckets[zlib.crc32(token.encode()) % len(buckets)] if r.literals else always).append(entry)
    return buckets, always


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, url: str = "url",
               keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """host, path, rule and verdict of every row, with the columns in `keep`.

    `rule` is the name of the winning rule and null where none with a name fits. A url that no
    rule fits is allowed. A null url, or one without `://`, has an empty host and path. Rows are
    judged one by one, so repeated rows get equal verdicts.
    """
    parts = pages.select(*keep, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    address = F.concat("host", "path")
    buckets, always = rule_index(rules, literal_counts(parts.select(address.alias("address")), rules))
    index = F.from_json(F.lit(json.dumps([*buckets, always])), _ENTRY)
    fetched = F.flatten(F.transform(url_tokens(address), lambda t: F.filter(
        F.get(index, F.crc32(t.cast("binary")) % len(buckets)), lambda r: r["token"] == t)))
    found = F.concat(fetched, F.get(index, F.lit(len(buckets))))
    ranked = F.array_max(F.transform(F.filter(found, lambda r: F.regexp_like(address, r["pattern"])), lambda r: F.struct(
        r["named"].alias("named"), r["size"].alias("size"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    return (parts.withColumn("won", ranked)
            .select(*keep, "host", "path", F.when(F.col("won.named"), F.col("won.name")).alias("rule"),
                    F.coalesce("won.verdict", F.lit("allow")).alias("verdict")))


def judge_urls_job(spark: SparkSession, tables: str) -> DataFrame:
    return judge_urls(read_table(spark, tables, "pages"))
