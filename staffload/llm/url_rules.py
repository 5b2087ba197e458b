"""Allow and block rules for urls, matched by a sort-merge range join.

A host's labels are reversed, so a rule for a host and its subdomains covers one interval
of keys, and intervals are nested or apart. Urls and rules are dealt out by key range, each
rule to every range it reaches into. One sorted sweep per range keeps a stack of the rules
whose interval is open. A busy host is spread over several ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.llm.tables import lower_ascii, partitions, read_table

#: Keys drawn per range to place the borders between ranges.
DRAWN = 32
#: Verdict, host and path of each rule.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Sorts after every character of a host.
AFTER = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty without ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), r"\A[^?#]*", 0)


def host_key(host: Column) -> Column:
    """``blog.example.org`` as ``org.example.blog.``, so subdomains share a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(keyed: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Borders between key ranges with about equally many urls, from a bounded draw."""
    drawn = keyed.select("key", "tie").orderBy(F.xxhash64("tie")).limit(DRAWN * ranges).collect()
    keys = sorted((r["key"], r["tie"]) for r in drawn)
    return [keys[k * len(keys) // ranges] for k in range(1, ranges)] if keys else []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of key, rules before urls; ``open_rules`` holds the nested rules around the current key."""
    open_rules: list[tuple[str, str, str, str]] = []
    for batch in batches:
        rules: list[str | None] = []
        verdicts: list[str | None] = []
        urls: list[bool] = []
        for key, host, path, verdict in zip(*(batch.column(k).to_pylist() for k in (1, 4, 5, 6))):
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            urls.append(verdict is None)
            best = None
            if verdict is not None:
                open_rules.append((key, host, path, verdict))
            else:
                fitting = [(len(h) + len(p), len(h), v == "block", h + p, v) for _, h, p, v in open_rules if path.startswith(p)]
                best = max(fitting, default=None)
            rules.append(best and best[3])
            verdicts.append(best and best[4])
        columns = [*(batch.column(k) for k in (3, 4, 5)), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page", "host", "path", "rule", "verdict"]).filter(pa.array(urls, pa.bool_()))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules(verdict, host, path)`` fit their host and all its subdomains if the url's path
    starts with theirs; the longest decides, and of equal ones the one that blocks. A url that
    no rule fits gets the verdict ``otherwise`` and a null rule, as do null urls and those
    without ``://``. Repeated rows are judged alike; other columns are ignored. An empty table
    gives an empty result, and without rules every url gets ``otherwise``.
    """
    ranges = partitions(pages.sparkSession)
    host, path = url_parts(F.coalesce(F.col(url_col), F.lit("")))
    urls = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    urls = urls.select(host_key(F.col("host")).alias("key"), F.xxhash64("page", "path").alias("tie"), "page", "host", "path")
    borders = _borders(urls, ranges)

    @F.pandas_udf("int")
    def range_of(key, tie):
        import pandas as pd

        return pd.Series([bisect_right(borders, x) for x in zip(key, tie)], dtype="int32")

    named = F.col("host").isNotNull() & (F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull()
    known = rules.where(named).select(host_key(lower_ascii(F.col("host"))).alias("key"), lower_ascii(F.col("host")).alias("host"), "path", "verdict").distinct()
    first, last = range_of("key", F.lit(-(1 << 63))), range_of(F.concat("key", F.lit(AFTER)), F.lit(0))
    known = known.withColumn("first", first).withColumn("last", last).select(F.explode(F.sequence("first", "last")).alias("range"), "key", "host", "path", "verdict")
    nothing = F.lit(None)
    rows = urls.select(range_of("key", "tie").alias("range"), "key", F.lit(1).alias("kind"), "page", "host", "path", nothing.cast("string").alias("verdict"))
    rows = rows.unionByName(known.select("range", "key", F.lit(0).alias("kind"), nothing.cast(rows.schema["page"].dataType).alias("page"), "host", "path", "verdict"))
    swept = rows.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "key", "kind")
    schema = rows.select("page", "host", "path", F.lit("").alias("rule"), "verdict").schema
    for field in schema:
        field.nullable = True
    judged = swept.mapInArrow(_sweep, schema)
    return judged.select(F.col("page").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark))
