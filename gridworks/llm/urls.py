"""Allow and block lists for urls, matched with a trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rules one trie may hold; it is sent to every executor (about 1 KB a rule).
MAX_RULES = 100_000


def url_host(url):
    """Host of a url column: what follows the first ``://``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url):
    """Path of a url column: what follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Trie of (``host/path``, verdict) rules over reversed host labels, then path segments.

    The last segment of a rule's path may be a part of a segment: ``org/en/1`` fits
    ``/en/17``. Where a rule is both allowed and blocked, block counts.
    """
    root: dict = {"labels": {}, "path": None}
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; one trie holds at most {MAX_RULES}")
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node["labels"].setdefault(label, {"labels": {}, "path": None})
        node["path"] = node["path"] or {"segments": {}, "ends": {}}
        node = node["path"]
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node["segments"].setdefault(segment, {"segments": {}, "ends": {}})
        if node["ends"].get(last, (None, "allow"))[1] == "allow":
            node["ends"][last] = (rule, verdict)
    return root


def _longest_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
    found = None
    for segment in segments:
        for cut in range(len(segment) + 1) if node["ends"] else ():
            found = node["ends"].get(segment[:cut], found)
        node = node["segments"].get(segment)
        if node is None:
            break
    return found


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule that fits ``host`` and ``path``: most host labels first, then the longest path."""
    segments, found, node = path.split("/"), None, trie
    for label in reversed(host.split(".")):
        node = node["labels"].get(label)
        if node is None:
            break
        if node["path"]:
            found = _longest_path(node["path"], segments) or found
    return found


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id",
                url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every url by the longest fitting rule.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict``: ``allow`` or ``block``, ``default`` where no rule fits. A
    null url or one without ``://`` has an empty host and path and fits no rule.
    Repeated rows are judged alike.

    The trie goes to the executors once; its size is bounded by ``MAX_RULES``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [match(trie.value, host, path) or (None, default)
                     for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    kind = parts.schema[0].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
