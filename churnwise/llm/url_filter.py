"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

The URLs that a rule decides are the labelled examples from which the trees learn
how blocked and allowed URLs look; the trees then judge the URLs without a rule.
Parsing, features, training and scoring are Spark SQL functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_pages, stored

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "path_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_rate", "suffix_share"]


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both empty for null or no ``://``."""
    address = F.coalesce(F.col(url), F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(address, PARTS, 1), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(address, PARTS, 2)))


def matching_rule(rules=RULES) -> Column:
    """The longest rule that fits host (or a parent domain of it) and start of path, else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((F.col("host") == domain) | F.endswith(F.col("host"), F.lit(f".{domain}"))) & F.startswith(
            F.col("path"), F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def verdict_of(rule: str, rules=RULES) -> Column:
    verdict = F.lit(None).cast("string")
    for name, says in rules:
        verdict = F.when(F.col(rule) == name, F.lit(says)).otherwise(verdict)
    return verdict


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.char_length(text)
    share = lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))


def with_features(parsed: DataFrame, url: str = "url") -> DataFrame:
    """Lexical features of each URL; empty ones have zeros."""
    address = F.coalesce(F.col(url), F.lit(""))
    size = F.char_length(address)
    occurs = lambda c, where: (F.char_length(where) - F.char_length(F.replace(where, F.lit(c), F.lit("")))).cast("double")
    return parsed.withColumns({
        "length": size.cast("double"),
        "path_length": F.char_length("path").cast("double"),
        "depth": occurs("/", F.col("path")),
        "labels": occurs(".", F.col("host")),
        "digit_ratio": F.when(size > 0, F.char_length(F.regexp_replace(address, "[^0-9]", "")) / size).otherwise(0.0),
        "entropy": F.when(size > 0, entropy(address)).otherwise(0.0),
        "parameters": occurs("=", address),
        "hyphens": occurs("-", address),
        "suffix": F.substring_index("host", ".", -1),
    })


def suffix_statistics(labelled: DataFrame, strength: float = 20.0) -> DataFrame:
    """Per host suffix: smoothed rate of blocked URLs, and log share of labelled URLs."""
    total = labelled.agg(F.avg("label").alias("rate"), F.count(F.lit(1)).alias("n")).first()
    n = F.count(F.lit(1))
    return labelled.groupBy("suffix").agg(
        ((F.sum("label") + F.lit(strength * (total["rate"] or 0.0))) / (n + strength)).alias("suffix_rate"),
        F.log1p(1000.0 * n / F.lit(max(total["n"], 1))).alias("suffix_share"))


def _fitting_sample(labelled: DataFrame, counts: dict[float, int], rows: int) -> DataFrame:
    """At most ``rows`` labelled URLs, a tenth of them at least from the rarer class if it has as many.

    Weights give both classes the shares that they have among all labelled URLs.
    """
    total, rare = sum(counts.values()), min(counts, key=lambda c: (counts[c], c))
    few = min(counts[rare], max(rows * counts[rare] // total, rows // 10, 1))
    drawn = {c: few if c == rare else min(counts[c], rows - few) for c in counts}
    parts = [labelled.where(F.col("label") == c)
             .select("label", "suffix", *FEATURES[:-2], F.xxhash64("url").alias("draw"),
                     F.lit(counts[c] / n * sum(drawn.values()) / total).alias("weight"))
             .orderBy("draw").limit(n) for c, n in drawn.items()]
    return parts[0].unionByName(parts[1])


def judge(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules=RULES,
          sample_rows: int = 20_000, rounds: int = 15, depth: int = 4, threshold: float = 0.5) -> DataFrame:
    """Verdict for every URL: its longest rule's, else the trees'.

    The trees are fitted on at most ``sample_rows`` URLs that have a rule, chosen by
    hash so that a re-run takes the same ones; suffixes are counted on all of them.
    Returns one row per input row:
    page_id, host, path, rule, verdict, score (null where a rule decides).  Null
    and malformed URLs have an empty host and path and are judged by the trees.
    Where the rules decide only one way or not at all, there is nothing to learn,
    and URLs without a rule get that one verdict, or ``allow``.
    """
    parsed = with_parts(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")))
    judged = with_features(parsed.withColumn("rule", matching_rule(rules))).withColumn("said", verdict_of("rule", rules))
    labelled = judged.where("said is not null").withColumn("label", (F.col("said") == "block").cast("double"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    columns = ["page_id", "host", "path", "rule"]
    if len(counts) < 2:
        only = "block" if 1.0 in counts else "allow"
        return judged.select(*columns, F.coalesce("said", F.lit(only)).alias("verdict"),
                             F.lit(None).cast("double").alias("score"))
    sample = stored(_fitting_sample(labelled, counts, sample_rows), "labelled-urls")
    suffixes = stored(suffix_statistics(labelled), "url-suffixes")
    unseen = {"suffix_rate": counts[1.0] / sum(counts.values()), "suffix_share": 0.0}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    prepared = lambda df: assembler.transform(df.join(suffixes, "suffix", "left").fillna(unseen))
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7, weightCol="weight").fit(
        prepared(sample).select("label", "weight", "features"))
    score = vector_to_array("probability")[1]
    return (model.transform(prepared(judged))
            .withColumn("score", F.when(F.col("said").isNull(), score))
            .select(*columns, F.coalesce("said", F.when(F.col("score") >= threshold, "block").otherwise("allow")).alias("verdict"),
                    "score"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL verdict of every page."""
    return judge(read_pages(spark, data_dir))
