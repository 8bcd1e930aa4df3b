"""URL rules found through their rarest literal token.

Each rule is a host (with its subdomains) and the beginning of a path. It is filed under
the one of its literal tokens that the fewest URLs contain. A URL's tokens then fetch the
few rules filed under them, and only those rules' regular expressions run on it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules beyond this number are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_RULES = 200_000
_TOKEN = r"[^./]+"


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for URLs of ``host`` whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _tokens(rule: Rule) -> list[str]:
    """Tokens that every URL of the rule contains whole; the last of an open path may go on."""
    path = rule.path[: rule.path.rfind("/") + 1]
    return sorted(set(re.findall(_TOKEN, f"{rule.host}{path}")))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """The rule and verdict for every URL: the longest rule that fits, else ``otherwise``.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path; null if none fits) and
    ``verdict``, one row per input row. A null URL, or one without ``://``, has an empty
    host and path and fits no rule. Repeated rows and missing ids get their own answers.
    An empty table or an empty list of rules is fine.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({_TOKEN})"), 1))
    listed = [
        (f"{r.host}{r.path}", r.verdict, rf"^([^/]*\.)?{re.escape(r.host + r.path)}", token) for r in rules for token in _tokens(r)
    ]
    filed = spark.createDataFrame(listed, "rule string, verdict string, pattern string, token string")
    hint = F.broadcast if len(listed) <= MAX_BROADCAST_RULES else lambda frame: frame

    by_token = urls.select("id", "host", "path", F.explode(tokens).alias("token"))
    seen = by_token.join(hint(filed.select("token").distinct()), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    index = filed.join(seen, "token", "left").groupBy("rule", "verdict", "pattern").agg(rarest)

    fitting = by_token.join(hint(index), "token").where(F.expr("concat(host, path) rlike pattern"))
    best = fitting.groupBy("id", "host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    answers = best.select(F.struct("id", "host", "path").alias("of"), "best")
    return urls.join(answers, F.struct("id", "host", "path").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
