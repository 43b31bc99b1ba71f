"""Allow and block rules for URLs, matched by a sorted sweep.

A host read from its last label backwards (``net.example.blog.``) turns "this
host and all its subdomains" into one interval of sorted keys, and the
intervals of different hosts nest or lie apart.  URLs and the starts and ends
of the intervals are sorted together.  Going through them in order, the rules
in force at a URL are those of the last start or end before it, which carries
the whole stack of hosts open after it.  No URL is compared with rules that
do not cover its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _stack_events(rules: DataFrame) -> DataFrame:
    """Interval starts and ends of the rules' hosts, each with the rules in force after it."""
    of_host = (
        rules.where("action is not null and host is not null and path is not null")
        .select(host_key(F.col("host")).alias("key"), "action", "path", F.concat("host", "path").alias("rule"))
        .distinct()
        .groupBy("key")
        .agg(F.collect_list(F.struct(F.length("rule").alias("length"), "rule", "path", "action")).alias("own"))
    )
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.", -1)
    around = (
        of_host.select("key", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n"), labels.alias("labels"))
        .select("key", F.concat(F.array_join(F.slice("labels", 1, F.col("n")), "."), F.lit(".")).alias("outer_key"))
        .join(of_host.select(F.col("key").alias("outer_key"), "own"), "outer_key")
        .groupBy("key")
        .agg(
            F.flatten(F.collect_list("own")).alias("inside"),
            F.flatten(F.collect_list(F.when(F.col("outer_key") != F.col("key"), F.col("own")))).alias("after"),
        )
    )
    # "/" follows "." in byte order, so it ends the interval of all keys that start with ``key``.
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return around.select(
        F.explode(
            F.array(
                F.struct(F.col("key").alias("at"), F.lit(1).alias("turn"), F.col("inside").alias("stack")),
                F.struct(end.alias("at"), F.lit(0).alias("turn"), F.col("after").alias("stack")),
            )
        ).alias("event")
    ).select("event.*")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", lanes: int | None = None) -> DataFrame:
    """The rule that decides each row of ``pages`` (``page_id``, ``url``), and its verdict.

    ``rules`` has ``action``, ``host`` and ``path``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest rule
    wins, and among equally long ones the first in text order.  A URL that no
    rule fits gets a null ``rule`` and the verdict ``otherwise``.  A null URL
    or one without ``://`` has an empty host and path.  Repeated rows are
    judged each.  Rules with a null field are ignored.

    Rows are spread over ``lanes`` (by default the session's shuffle
    partitions) whatever their host, so a host with most of the rows is no
    single task; every lane gets the rules' events.
    """
    lanes = lanes or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(lanes)).cast("int").alias("lane"),
    ).withColumns({"at": host_key(F.col("host")), "turn": F.lit(2)})
    events = _stack_events(rules).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    order = Window.partitionBy("lane").orderBy("at", "turn")
    in_force = F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = F.filter("in_force", lambda r: F.startswith(F.col("path"), r["path"]))
    longest = F.array_max(F.transform(fitting, lambda r: r["length"]))
    best = F.array_min(
        F.transform(F.filter(fitting, lambda r: r["length"] == longest), lambda r: F.struct(r["rule"], r["action"]))
    )
    return (
        urls.unionByName(events, allowMissingColumns=True)
        .withColumn("in_force", in_force)
        .where("turn = 2")
        .withColumn("best", best)
        .select(
            "page_id",
            "host",
            "path",
            F.col("best")["rule"].alias("rule"),
            F.coalesce(F.col("best")["action"], F.lit(otherwise)).alias("verdict"),
        )
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
