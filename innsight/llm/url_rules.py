"""URL filters: allow and block rules found through the rarest word that each rule needs.

A rule is a host with a path prefix (``example.com/de/``) or a regular expression with the literals that every
match contains: whole words, or three letters of a host where words run together. The rules are indexed by the one
of their literals that is rarest among the URLs at hand. A URL's literals fetch the rules that may fit, and only
their regular expressions run. Rules without a literal run on every URL. Only Spark's column functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, whole_row
from innsight.operators.joins import broadcast_if_small

WORDS = "[^0-9a-z]+"  # separates the words of a lower-cased URL


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on host and path; ``words`` are whole words of every address that it matches, or, after a ``*``, three
    neighbouring characters of its host.

    ``strength`` decides between rules that match: the highest wins, then the smallest name.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    strength: int


def host_rule(verdict: str, host: str, path: str) -> Rule:
    """Fits the host and its subdomains where the path starts with ``path``; the longest such rule wins."""
    whole = path if path.endswith("/") else path[:path.rfind("/") + 1]  # the last word may go on
    words = re.split(WORDS, f"{host}{whole}".lower())
    return Rule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(filter(None, words)),
                1000 + len(host + path))


# What unwanted addresses usually contain, by category: words that tell anywhere in an address, words that tell only
# in a host, where a path may use them in earnest, and parts of run-together host names. Then neighbouring words that tell together.
UNWANTED_WORDS = {
    "betting": ("casino casinos poker roulette blackjack jackpot sportsbook bookmaker bookmakers baccarat slotmachine togel",
                "bet bets betting gamble gambling slots wager bingo lottery lotto odds",
                "casino|poker|jackpot|sportsbook|gambling|betting|roulette|blackjack"),
    "adult": ("porn porno pornos xxx hentai milf camgirls sexcam sexcams blowjob hardcoresex",
              "adult adults sex sexy nude nudes naked erotic erotica escort escorts camsex fetish",
              "porn|porno|xxx|hentai|sexcam|sexcams|camgirls|escorts"),
    "pharmacy": ("viagra cialis levitra tramadol xanax phentermine kamagra sildenafil tadalafil",
                 "pills pill meds rx steroids painkillers", "viagra|levitra|kamagra|tramadol"),
    "advertising": ("adserver adservers adservice adclick adsystem doubleclick googlesyndication popunder clickbank adtech",
                    "ad ads advert adverts advertising tracker trackers tracking clicktrack affiliate affiliates",
                    "adserver|adserving|adservice|adsystem|doubleclick|popads|popunder|adnetwork"),
    "link farm": ("spam linkfarm linkfarms backlink backlinks linkexchange linkwheel blackhatseo",
                  "seolinks freelinks buylinks paidlinks toplinks", "linkfarm|backlinks|linkexchange|linkwheel|freelinks|buylinks"),
}
UNWANTED_PHRASES = {
    "betting": ["free spins", "no deposit bonus", "sports odds", "online slots", "live dealer", "bet now"],
    "adult": ["live cams", "hot singles", "adult dating", "adult videos", "sex chat"],
    "pharmacy": ["online pharmacy", "without prescription", "no prescription", "cheap pills", "buy pills", "diet pills"],
    "advertising": ["click track", "banner ads", "ad click", "ads redirect", "affiliate click"],
    "link farm": ["link exchange", "buy links", "paid links", "free links", "submit links"],
}
_EARNEST = r"(?!-(?:education|learning|learners|literacy|care|school|ed)(?:[^a-z0-9]|$))"  # as in adult-education, sex-education


def unwanted_rules() -> list[Rule]:
    """Rules named ``word:`` and the word or phrase, or the category for a run-together host name."""
    rules = []
    for category, (anywhere, in_host, joined) in UNWANTED_WORDS.items():
        rules += [Rule(f"word:{w}", "block", rf"(?i)(?:^|[^a-z0-9]){w}(?:[^a-z0-9]|$)", (w,), 1) for w in anywhere.split()]
        rules += [Rule(f"word:{w}", "block", rf"(?i)^(?:[^/]*[^a-z0-9/])?{w}{_EARNEST}(?:[^a-z0-9]|$)", (w,), 1) for w in in_host.split()]
        rules += [Rule(f"word:{category}", "block", rf"^[^/]*{w}", tuple(f"*{w[i:i + 3]}" for i in range(len(w) - 2)), 0) for w in joined.split("|")]
        rules += [Rule(f"word:{p}", "block", rf"(?i)(?:^|[^a-z0-9]){'[^a-z0-9]+'.join(p.split())}(?:[^a-z0-9]|$)", tuple(p.split()), 1)
                  for p in UNWANTED_PHRASES[category]]
    return rules


UNWANTED = unwanted_rules()


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the name of the winning rule or null) and ``verdict``.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; the path goes
    on to ``?`` or ``#``. A null URL or one without ``://`` has neither. Pages that no rule fits are allowed.
    """
    spark = pages.sparkSession
    after = F.expr("substring(url, nullif(locate('://', url), 0) + 3)")
    rest = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = (pages.select(whole_row(pages).alias("row"), column(url_col).cast("string").alias("url"))
            .select("row", lower.alias("host"), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1).alias("path")))
    addresses = rows.select("host", "path").where("host != '' or path != ''").distinct()
    threes = F.when(F.length("host") > 2, F.transform(F.sequence(F.lit(1), F.length("host") - 2), lambda i: F.concat(
        F.lit("*"), F.substring("host", i, 3)))).otherwise(F.array())
    words = addresses.select("host", "path", F.explode(F.array_distinct(F.concat(
        F.split(F.lower(F.concat("host", "path")), WORDS), threes, F.array(F.lit(""))))).alias("word"))  # every address has ""

    book = spark.createDataFrame([(r.name, r.verdict, r.pattern, r.strength, sorted({*r.words} or {""})) for r in rules],
                                 "name string, verdict string, pattern string, strength int, words array<string>")
    wanted = book.select(F.explode("words").alias("word")).distinct()
    counts = words.join(broadcast_if_small(wanted), "word").groupBy("word").agg(F.count("*").alias("n"))
    index = (book.select("name", "verdict", "pattern", "strength", F.explode("words").alias("word"))
             .join(counts, "word", "left").groupBy("name", "verdict", "pattern", "strength")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).getField("word").alias("word")))
    fits = (words.join(broadcast_if_small(index), "word").where(F.expr("concat(host, path) rlike pattern"))
            .groupBy("host", "path").agg(F.min(F.struct(-F.col("strength"), F.col("name"), F.col("verdict"))).alias("best"))
            .select("host", "path", F.col("best.name").alias("rule"), F.col("best.verdict").alias("verdict")))
    added = ("host", "path", "rule", "verdict")
    return (rows.join(fits, ["host", "path"], "left")
            .select(*[F.col("row").getField(c).alias(c) for c in pages.columns if c not in added], "host", "path", "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict")))
