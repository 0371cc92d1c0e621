"""Allow or block URLs by host, path and pattern rules.

A rule can only fit a URL that contains all of the rule's literal words. So each rule is indexed
under its rarest word, counted over the URLs at hand. A URL's own words fetch the candidate
rules, and only their regular expressions run. Everything is built-in column functions; the rules
travel inside the query plan, as a few thousand short strings at most.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerflow.llm.corpus import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is ``host/path``: it fits the host, its subdomains, and paths that start so.

    A ``*`` in the pattern stands for any characters but ``/``; such rules decide only where no plain rule
    fits, and may begin with ``*`` to fit anywhere in a host.
    """

    verdict: str
    pattern: str

    @property
    def is_plain(self) -> bool:
        return "*" not in self.pattern

    @property
    def words(self) -> list[str]:
        """Literal words that stand whole in every URL the rule fits."""
        whole = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", self.pattern.lower())
        return whole or [""]

    @property
    def regex(self) -> str:
        literal = "[^/]*".join(re.escape(part) for part in self.pattern.split("*"))
        return rf"(?s)\A{'' if self.pattern[0] == '*' else '(?:[^/]*[.])?'}{literal}"


SITE_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)
#: Advertising, tracking, gambling and adult hosts, and pages that hold no prose.
PATTERN_RULES = tuple(
    Rule("block", pattern)
    for word in ("ads", "adserver", "adult", "casino", "porn", "xxx")
    for pattern in (f"*.{word}.*/", f"*-{word}.*/", f"{word}.*/", f"{word}-*/")
) + tuple(Rule("block", f"*/{page}/") for page in ("login", "signup", "cart", "checkout"))


def lower_ascii(column: Column) -> Column:
    return F.translate(column, UPPER, LOWER)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    form = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(text, form, 1)), F.regexp_extract(text, form, 2)


def words_of(address: Column) -> Column:
    return F.array_distinct(F.split(lower_ascii(address), "[^a-z0-9]+"))


def rule_index(addresses: DataFrame, rules: tuple[Rule, ...]) -> dict[str, list[Rule]]:
    """The rules by their rarest literal word; ``addresses`` has one column, host and path."""
    known = sorted({word for rule in rules for word in rule.words})
    counted = (
        addresses.select(F.explode(words_of(F.col(addresses.columns[0]))).alias("word"))
        .where(F.col("word").isin(known))
        .groupBy("word")
        .count()
    )
    counts = {row["word"]: row["count"] for row in counted.collect()}  # one row per rule word
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.words, key=lambda w: (counts.get(w, 0), w)), []).append(rule)
    return index


def filter_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = SITE_RULES + PATTERN_RULES,
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add host, path, rule and verdict to every row.

    The longest fitting plain rule decides and is named in ``rule``. Where none fits, ``rule`` is
    null and a fitting pattern rule decides, else ``default``. A null, empty or odd URL has an
    empty host and path. Repeated rows are judged alike; input columns with the names of the
    added ones are replaced.
    """
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    index = rule_index(judged.select(address.alias("address")), rules)
    if not index:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    by_word = F.create_map(
        *(
            item
            for word, own in sorted(index.items())
            for item in (
                F.lit(word),
                F.array(
                    *(
                        F.struct(
                            F.lit(len(r.pattern) if r.is_plain else 0).alias("size"),
                            F.lit(r.pattern).alias("pattern"),
                            F.lit(r.verdict).alias("verdict"),
                            F.lit(r.regex).alias("regex"),
                        )
                        for r in own
                    )
                ),
            )
        )
    )
    fetched = F.filter(
        F.transform(words_of(address), lambda word: F.try_element_at(by_word, word)),
        lambda own: own.isNotNull(),
    )
    always = F.coalesce(F.try_element_at(by_word, F.lit("")), F.array())
    candidates = F.array_distinct(F.concat(F.flatten(fetched), always))
    fitting = F.filter(candidates, lambda r: F.rlike(address, r["regex"]))
    best = F.array_max(fitting)  # plain rules by length, then pattern rules
    return (
        judged.withColumn("_best", best)
        .withColumns(
            {
                "rule": F.when(F.col("_best.size") > 0, F.col("_best.pattern")),
                "verdict": F.coalesce("_best.verdict", F.lit(default)),
            }
        )
        .drop("_best")
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the site and pattern rules on every page's URL."""
    return filter_urls(table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
