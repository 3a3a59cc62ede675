"""Allow and block urls by host and path rules, as a sort-merge range join.

A rule such as ``example.org/es/`` fits its host, all subdomains and every path
that starts with its path. Written with the host reversed (``org.example`` and
then the path), the urls that a rule fits lie in one interval of sorted keys,
and rule intervals are nested or apart. One sorted sweep over rules and urls
therefore needs only a stack of the open rules: a running count of opened and
closed intervals is the height of the stack, and the rule opened last at that
height is the innermost one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import lower_ascii, saved

#: Urls of a top-level domain that are swept together, unless it has more rules.
SHARE_URLS = 10_000
OPEN, URL, CLOSE = 0, 1, 2


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; then up to ``?``, ``#`` or the end. Both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def _key(labels: Column, path: Column) -> Column:
    """Bytes that sort a host's subdomains and paths behind it: the labels from the
    last to the first, a zero byte, then the path."""
    return F.encode(F.concat(F.array_join(F.reverse(labels), "."), F.lit("\0"), path), "UTF-8")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", share_urls: int = SHARE_URLS) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages`` (page_id, url).

    ``rules`` has (host, path, verdict). The longest fitting rule wins: the one
    with the longest host, then the longest path; of rules that differ only in
    their verdict the first in order of the alphabet. Urls that no rule fits,
    null ones and those without ``://`` among them, get the ``default`` verdict
    and no rule. Rules without host or path are left out; repeated pages stay.

    A url has one key for each domain it belongs to, so it meets the rules of
    its host and of every parent domain. The urls of a top-level domain are
    dealt into parts of about ``share_urls``, or of as many urls as the domain has
    rules if those are more, and its rules go to each part: all copies of rules
    together never outnumber the urls and rules. Urls of domains without rules
    are not swept.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    named = urls.filter("host != ''")
    labels = F.split("host", r"\.")
    top = F.element_at(labels, -1).alias("top")
    rules = rules.filter("host != '' and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    parts = F.ceil(F.col("urls") / F.greatest(F.col("rules"), F.lit(share_urls))).cast("int")
    domains = saved(
        named.groupBy(top).agg(F.count("*").alias("urls")).join(rules.groupBy(top).agg(F.count("*").alias("rules")), "top").select("top", parts.alias("parts")),
        "ruled_domains",
    )
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.slice(labels, i, F.size(labels))))
    distinct = named.select("host", "path").distinct().withColumn("top", top).join(domains, "top")
    keys = distinct.select("top", "parts", "host", "path", suffix.alias("domain")).select(
        "top",
        F.pmod(F.xxhash64("host", "path"), F.col("parts")).cast("int").alias("share"),
        _key(F.col("domain"), F.col("path")).alias("key"),
        F.lit(URL).alias("kind"),
        F.struct("host", "path").alias("url"),
        F.lit(None).cast("struct<host:string,path:string,verdict:string>").alias("rule"),
    )
    start = _key(labels, F.col("path"))
    dealt = rules.withColumn("top", top).join(domains, "top").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    ends = dealt.select(
        "top",
        "share",
        F.struct("host", "path", "verdict").alias("rule"),
        F.explode(F.array(F.struct(start.alias("key"), F.lit(OPEN).alias("kind")), F.struct(F.concat(start, F.unhex(F.lit("FF"))).alias("key"), F.lit(CLOSE).alias("kind")))).alias("end"),
    ).select("top", "share", "end.key", "end.kind", F.lit(None).cast("struct<host:string,path:string>").alias("url"), "rule")

    sweep = Window.partitionBy("top", "share").orderBy("key", "kind")
    change = F.when(F.col("kind") == OPEN, 1).when(F.col("kind") == CLOSE, -1).otherwise(0)
    height = F.sum(change).over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    level = Window.partitionBy("top", "share", "height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    opened = F.last(F.when(F.col("kind") == OPEN, F.col("rule")), ignorenulls=True).over(level)
    found = (
        keys.unionByName(ends)
        .withColumn("height", height)
        .filter((F.col("height") > 0) & (F.col("kind") != CLOSE))
        .withColumn("rule", opened)
        .filter(F.col("kind") == URL)
    )
    longest = F.struct(F.char_length("rule.host").alias("a"), F.char_length("rule.path").alias("b"))
    verdicts = found.groupBy("url.host", "url.path").agg(F.max_by("rule", longest).alias("found"))
    # Verdicts grow with the urls: a merge join never holds them all in one task.
    judged = named.join(saved(verdicts, "url_verdicts").hint("merge"), ["host", "path"], "left")
    return judged.unionByName(urls.filter("host = ''"), allowMissingColumns=True).select(
        "page_id",
        "host",
        "path",
        F.concat("found.host", "found.path").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
