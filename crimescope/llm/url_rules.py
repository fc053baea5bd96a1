"""URL filter lists as a sort-merge range join.

A host with its labels reversed ("com.example.www.") turns "this host and all
its subdomains" into one interval of keys: everything that starts with the
rule's reversed host. URLs are dealt out by key range, each rule goes to every
range that its interval touches, and a sorted sweep over a range keeps a stack
of the rules whose intervals are open, the innermost on top.

Ranges come from a bounded sample of keys. A key so frequent that it fills
several ranges is spread over all of them, so no host or URL lands in one task.
"""

from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 20
# Longer keys are cut in range limits only; rows keep their whole keys.
LIMIT_CHARS = 200

VERDICTS = "id string, host string, path string, rule string, verdict string"


def host_and_path(url) -> tuple:
    """Columns: lower-cased host and path of a URL; both empty without "://"."""
    rest = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, rest, 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.coalesce(F.regexp_extract(url, rest, 2), F.lit(""))


def _reversed_host(host):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(default: str):
    def longest(stack: list, path: str):
        found = None
        for host, _, rules, lengths in stack:
            for n in lengths:
                if path[:n] in rules:
                    if found is None or n + len(host) >= found[0]:
                        found = (n + len(host), host + path[:n], rules[path[:n]])
                    break
        return found[1:] if found else (None, default)

    def sweep(parts):
        stack: list = []
        now = None
        for part in parts:
            out = []
            for place, key, id_, host, path, verdict in zip(
                part["place"], part["key"], part["id"], part["host"], part["path"], part["verdict"], strict=True
            ):
                if place != now:
                    stack, now = [], place
                while stack and not key.startswith(stack[-1][1]):
                    stack.pop()
                if verdict is None:
                    out.append((id_, host, path, *longest(stack, path)))
                    continue
                if not stack or stack[-1][1] != key:
                    stack.append((host, key, {}, []))
                rules, lengths = stack[-1][2:]
                if path not in rules or verdict == "block":
                    rules[path] = verdict
                lengths[:] = sorted({*lengths, len(path)}, reverse=True)
            yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"])

    return sweep


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has host, path and verdict ("allow" or "block"). A rule fits its
    host and all subdomains if the URL's path starts with the rule's path. The
    longest host and path together win; of two as long, the longer host; of
    equal rules, "block". Rules with a null are left out.

    Returns one row per URL row: ``id_col``, host, path, rule (host and path,
    null if none fits) and verdict (``default`` if none fits). A null URL or
    one without "://" has an empty host and path. Repeated rows stay repeated.
    """
    spark = urls.sparkSession
    host, path = host_and_path(F.col(url_col))
    kind = urls.schema[id_col].dataType
    wanted = urls.select(F.col(id_col).cast("string").alias("id"), host.alias("host"), path.alias("path"))
    wanted = wanted.withColumn("key", F.concat(_reversed_host("host"), "path"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        wanted.select(F.substring("key", 1, LIMIT_CHARS).alias("key"), F.xxhash64("id", "key").alias("turn"))
        .orderBy("turn", "key").limit(ranges * SAMPLES_PER_RANGE).collect()
    )
    limits = sorted(row.key for row in sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]

    @F.pandas_udf("array<int>")
    def span(low: pd.Series, high: pd.Series) -> pd.Series:
        return pd.Series([[bisect_left(limits, a), bisect_right(limits, b)] for a, b in zip(low, high, strict=True)])

    short = F.substring("key", 1, LIMIT_CHARS)
    dealt = wanted.withColumn("span", span(short, short)).select(
        (F.col("span")[0] + F.pmod(F.xxhash64("id"), F.col("span")[1] - F.col("span")[0] + 1)).cast("int").alias("place"),
        "key", F.lit(1).alias("turn"), "id", "host", "path", F.lit(None).cast("string").alias("verdict"),
    )
    intervals = rules.select("host", "path", "verdict").dropna().withColumn("key", _reversed_host("host"))
    # "/" follows "." in the order of characters, so it ends the interval.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    opened = intervals.withColumn("span", span(short, F.substring(end, 1, LIMIT_CHARS))).select(
        F.explode(F.sequence(F.col("span")[0], F.col("span")[1])).alias("place"),
        "key", F.lit(0).alias("turn"), F.lit(None).cast("string").alias("id"), "host", "path", "verdict",
    )
    swept = (
        dealt.unionByName(opened).repartition(ranges, "place").sortWithinPartitions("place", "key", "turn")
        .mapInPandas(_sweep(default), VERDICTS)
    )
    return swept.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
