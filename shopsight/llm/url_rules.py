"""Allows or blocks URLs by rules for hosts and paths; the longest matching rule decides.

The rules form a trie: host labels from the right, so that a rule covers its
subdomains, then whole path segments, then the beginning of the last segment.
Looking a URL up takes as many steps as it has labels and segments, however many
rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table

#: (host, beginning of the path, verdict)
Rule = tuple[str, str, str]
ALLOW, BLOCK = "allow", "block"
SITE_RULES: list[Rule] = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
#: Rules in one trie sent to the executors; longer lists are looked up one trie after another.
TRIE_RULES = 200_000


class Node:
    """A host label or path segment: what may follow it, and the rules that end in it."""

    __slots__ = ("after", "paths", "ends")

    def __init__(self):
        self.after: dict[str, Node] = {}
        self.paths: Node | None = None
        self.ends: dict[str, tuple[str, str]] = {}

    def __reduce__(self):
        return _node, (self.after, self.paths, self.ends)


def _node(after, paths, ends) -> Node:
    node = Node()
    node.after, node.paths, node.ends = after, paths, ends
    return node


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of ``rules``; of two verdicts on the same host and path, ``block`` stands."""
    root = Node()
    for host, path, verdict in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.after.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *whole, last = path.split("/")
        for segment in whole:
            node = node.after.setdefault(segment, Node())
        if node.ends.get(last, ("", ALLOW))[1] != BLOCK:
            node.ends[last] = (host.lower() + path, verdict)
    return root


def longest_rule(trie: Node, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule for the host and path, and its verdict."""
    best: tuple[str | None, str | None] = (None, None)
    node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.after.get(label)
        if node is None:
            break
        at = node.paths
        for segment in segments:
            if at is None:
                break
            if at.ends:
                for length in range(len(segment) + 1):
                    found = at.ends.get(segment[:length])
                    if found and len(found[0]) >= len(best[0] or ""):
                        best = found
            at = at.after.get(segment)
    return best


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _overrides(later: str, found: str) -> Column:
    """Whether a later trie's rule stands against the one found so far, as it would if both were in one trie.

    The longer rule does, of two equally long ones that with the longer host;
    a rule that comes again does unless the verdict is ``block`` already.
    """
    size = "struct(length({0}.rule), length(substring_index({0}.rule, '/', 1)))".format
    return F.expr(f"{later}.rule is not null and ({found}.rule is null or if({later}.rule = {found}.rule, "
                  f"{found}.verdict != '{BLOCK}', {size(later)} > {size(found)}))")


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with host, path, rule and verdict of its ``url``.

    URLs that no rule fits have a NULL rule and the verdict ``otherwise``; a NULL
    URL or one without ``://`` has an empty host and path, which no rule fits.
    Input columns of the four names are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict")
    judged = pages.withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    judged = judged.withColumn("_found", F.lit(None).cast("struct<rule:string,verdict:string>"))
    for start in range(0, len(rules), TRIE_RULES):
        trie = spark.sparkContext.broadcast(build_trie(rules[start:start + TRIE_RULES]))

        @F.pandas_udf("rule string, verdict string")
        def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([longest_rule(trie.value, *x) for x in zip(hosts, paths)], columns=["rule", "verdict"])

        # or else each use of the result would look the rules up again
        judged = judged.withColumn("_next", look_up.asNondeterministic()("host", "path")).withColumn(
            "_found", F.when(_overrides("_next", "_found"), F.col("_next")).otherwise(F.col("_found"))).drop("_next")
    return judged.select(*pages.columns, "host", "path", F.col("_found.rule").alias("rule"),
                         F.coalesce("_found.verdict", F.lit(otherwise)).alias("verdict"))


def run_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")
