"""URL filter: allow and block entries in a trie over reversed host labels and path segments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.llm.batches import with_results
from candlewick.workspace import ship_package

Rule = tuple[str, str]  # (verdict, host and path, such as "example.net/en/")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both are empty if the URL is null or has no ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


class RuleTrie:
    """Finds the most specific entry for a URL: the one with the most host labels, then the longest path.

    A node is a dict. Host labels lead from the top-level domain down; the key ``None`` leads from a host
    to its paths, whose whole segments lead on. A path's last segment may be the beginning of a longer
    one, so it is kept under ``""`` as an ending with its rule.
    """

    def __init__(self, rules: list[Rule]):
        self.root: dict = {}
        for verdict, pattern in rules:
            host, slash, path = pattern.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *whole, last = (slash + path).split("/")
            node = node.setdefault(None, {})
            for segment in whole:
                node = node.setdefault("/" + segment, {})
            # A block entry wins over an allow entry for the same host and path.
            endings = node.setdefault("", {})
            if verdict == "block" or last not in endings:
                endings[last] = (pattern, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        node, found, segments = self.root, None, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._longest(node.get(None), segments) or found
        return found

    @staticmethod
    def _longest(node: dict | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            if node is None:
                break
            endings = node.get("", {})
            fitting = [e for e in endings if segment.startswith(e)]
            if fitting:
                found = endings[max(fitting, key=len)]
            node = node.get("/" + segment)
        return found


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages``: (id, host, path, rule, verdict).

    An entry fits its host and all subdomains if the URL's path starts with the entry's; the most specific
    one decides. Without one, ``rule`` is null and ``verdict`` is ``otherwise``. The trie is broadcast, so
    the entries must fit in memory. An empty table gives an empty result; other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    def judge(urls):
        parts = [split_url(u) for u in urls]
        found = [trie.value.find(*p) or (None, otherwise) for p in parts]
        return {"host": [h for h, _ in parts], "path": [p for _, p in parts], "rule": [r for r, _ in found], "verdict": [v for _, v in found]}

    return with_results(pages, [id_col], url_col, judge, "host string, path string, rule string, verdict string")
