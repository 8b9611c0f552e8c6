"""Filtering pages by their address: a list of rules, and rules mined from what that list decides.

Addresses that a listed rule judges are labelled examples. Frequent
combinations of their parts (host labels, path words, names of query fields)
are mined with FP-growth, and those that nearly always lead to the same verdict
become rules for the addresses that the list leaves open. A mined rule is found
through its rarest part, by an inverted index.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netgauge.llm.tables import stored
from netgauge.operators.joins import broadcast_if_small

FEWEST = 5  # labelled addresses behind a rule


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else an empty text."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host's ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_parts(url: str, host: str, path: str) -> Column:
    """The distinct parts of an address that rules combine: host labels, path words and names of query fields.

    Numbers and words with digits name single pages and are left out.
    """
    labels = F.transform(F.split(host, r"\."), lambda p: F.concat(F.lit("host "), p))
    words = F.transform(F.split(path, r"[^\p{L}]*[/.][^\p{L}]*"), lambda p: F.concat(F.lit("path "), F.lower(p)))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    fields = F.transform(F.split(query, "&"), lambda p: F.concat(F.lit("field "), F.split(p, "=")[0]))
    return F.array_distinct(F.filter(F.concat(labels, words, fields), lambda p: ~p.rlike(r"(^\w+ $)|\d")))


def listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule (host, path, verdict) that fits each distinct address (url, host, path); without one, no row.

    A rule fits its host and all hosts below it where the path starts with its
    own. Returns url, ``rule`` (host and path) and ``verdict``. Of rules of
    equal length the one with the longer host is taken, then the first in order.
    """
    above = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    names = broadcast_if_small(rules.select(F.col("host").alias("name"), F.col("path").alias("below"), "verdict"))
    fits = urls.select("url", "path", F.explode(above).alias("name")).join(names, "name").where(F.col("path").startswith(F.col("below")))
    found = F.struct(
        (F.length("name") + F.length("below")).alias("size"), F.length("name").alias("host_size"),
        F.concat("name", "below").alias("rule"), "verdict",
    )
    return fits.groupBy("url").agg(F.max(found).alias("found")).select("url", "found.rule", "found.verdict")


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Combinations of ``parts`` that lead to a ``verdict``, with the confidence and support of each.

    Both thresholds are shares: of all labelled rows, and of those with the
    combination. At least ``FEWEST`` rows must support a rule. A combination is
    dropped where some of its parts alone are at least as sure of the same
    verdict. Without labelled rows there are no rules.
    """
    spark, rows = labelled.sparkSession, labelled.count()
    schema = "parts array<string>, verdict string, confidence double, support double"
    if rows < FEWEST:
        return spark.createDataFrame([], schema)
    items = labelled.select(F.array_append("parts", F.concat(F.lit("verdict "), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, FEWEST / rows), minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict ")).select(
        F.array_sort("antecedent").alias("parts"), F.substring(F.col("consequent")[0], 9, 1_000).alias("verdict"), "confidence", "support"
    )
    rules = stored(rules, "mined-rules")
    wide = rules.select(F.col("parts").alias("all_parts"), "verdict", F.col("confidence").alias("sure"))
    simpler = with_index(wide, "all_parts", rules.withColumnRenamed("verdict", "to")).where(
        (F.col("verdict") == F.col("to")) & (F.size("parts") < F.size("all_parts")) & (F.col("confidence") >= F.col("sure"))
    )
    spare = simpler.select(F.col("all_parts").alias("parts"), "verdict").distinct()
    return stored(rules.join(spare, ["parts", "verdict"], "left_anti"), "rules")


def with_index(rows: DataFrame, parts: str, rules: DataFrame) -> DataFrame:
    """``rows`` joined with every rule whose ``parts`` are all among theirs, found through the rule's rarest part."""
    each = rules.select(F.explode("parts").alias("part"))
    counts = each.groupBy("part").agg(F.count("*").alias("n"))
    rarest = (
        rules.select("parts", F.explode("parts").alias("part")).join(counts, "part")
        .groupBy("parts").agg(F.min_by("part", F.struct("n", "part")).alias("index"))
    )
    indexed = broadcast_if_small(stored(rules.join(rarest, "parts"), "rule-index"), 100_000)
    return rows.withColumn("index", F.explode(parts)).join(indexed, "index").where(F.size(F.array_except("parts", parts)) == 0).drop("index")


def judge_urls(pages: DataFrame, rules: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """The verdict on every page's address, from a list of ``rules`` (host, path, verdict) and what they teach.

    Returns page_id, ``host``, ``path``, ``rule`` (the listed one, else null) and
    ``verdict``: the listed rule's, else that of the surest mined rule, else
    ``allow``. A null address and one without ``://`` have an empty host and path
    and are allowed. Repeated rows each get the same verdict; other columns are
    ignored. Each distinct address is judged once.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = stored(rows.select("url").distinct().select("url", url_host("url").alias("host"), url_path("url").alias("path")), "urls")
    listed = listed_rules(urls, rules)
    judged = urls.join(listed, "url", "left").withColumn("parts", url_parts("url", "host", "path"))
    judged = stored(judged, "listed-urls")
    mined = mine_rules(judged.where("verdict IS NOT NULL").select("parts", "verdict"), min_support, min_confidence)
    open_ = judged.where("verdict IS NULL").select("url", F.col("parts").alias("url_parts"))
    surest = F.max_by("verdict", F.struct("confidence", "support", F.size("parts"), F.array_join("parts", " ")))
    learnt = with_index(open_, "url_parts", mined).groupBy("url").agg(surest.alias("learnt"))
    verdicts = judged.join(learnt, "url", "left").select(
        "url", "host", "path", "rule", F.coalesce("verdict", "learnt", F.lit("allow")).alias("verdict")
    )
    return rows.join(verdicts, "url").select("page_id", "host", "path", "rule", "verdict")
