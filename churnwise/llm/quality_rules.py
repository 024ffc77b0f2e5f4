"""Quality rules: measures of each text, and host verdicts from the rates of failure.

A page can pass every rule and still come from a host that mostly publishes junk.
The rules therefore decide twice: on the document itself, and, through the rate at
which its host's documents fail, on the host.  Rates of small hosts are shrunk
towards the rate of all hosts by a beta prior estimated from the hosts themselves.
Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_documents, stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use the result as often as ``body`` needs it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _covered(starts: Column) -> Column:
    """Words covered by windows at these ascending positions."""
    reach = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(reach, F.lit(0), lambda total, n: total + n)


def _repeated_starts(windows: Column) -> Column:
    """Positions of the window hashes that occur more than once: sort, compare neighbours."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))

    def twins(s: Column) -> Column:
        same = lambda e, i: F.coalesce(e["h"] == F.get(s, i + 1)["h"], F.lit(False)) | F.coalesce(
            e["h"] == F.get(s, i - 1)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, same), lambda e: e["p"]))

    return bind(ranked, twins)


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that the text holds twice or more."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    count = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        bind(_repeated_starts(h), _covered)))
    return F.when(F.size(words) > WINDOW, count).otherwise(F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``measures`` with the counts that the rules look at.

    A null text counts as empty: no words, lines or symbols.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    measures = bind(words_of(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.translate(body, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(body).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return documents.withColumn("measures", measures)


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior fitted to all hosts.

    The prior's mean is the overall rate; its strength comes from how much more
    the hosts' rates vary than chance alone explains (method of moments).  One row
    per host, a null host included: host, n_documents, n_failed, rate.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    n, k = F.col("n_documents"), F.col("n_failed")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(k * k / n).alias("kk")).first()
    if not total["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = total["k"] / total["n"]
    chance = mean * (1 - mean)
    spread = total["kk"] / total["n"] - mean**2 - chance * total["hosts"] / total["n"]
    strength = min(max(chance / max(spread, 1e-9) - 1, 1.0), 1e6)
    return hosts.withColumn("rate", (k + F.lit(mean * strength)) / (n + F.lit(strength)))


def judge(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
          least_words: int = 10, most_repeats_pct: int = 20, most_symbols_pct: int = 10,
          most_dup_lines: int = 10, most_host_rate: float = 0.5) -> DataFrame:
    """Judge every document by its own text and by its host.

    A document fails the base rule when it has too few words or too large a share
    of repeated words.  A host's rate also counts documents with many symbols or
    repeated lines.  A document is kept when it passes the base rule and its
    host's shrunk rate is at most ``most_host_rate``.

    Returns one row per input row (repeated rows stay repeated): doc_id, the
    measures, base_failed, kept, host, host_rate.  Null texts count as empty and
    so fail; documents without a host are judged together as one host; an empty
    table gives an empty result.
    """
    measured = with_measures(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                                              F.col(host).cast("string").alias("host"))).select("doc_id", "host", "measures.*")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats_pct * F.col("n_words"))
    suspect = base | (100 * F.col("n_symbols") > most_symbols_pct * F.col("word_chars")) | (F.col("n_dup_lines") > most_dup_lines)
    measured = stored(measured.withColumn("base_failed", base).withColumn("suspect", suspect), "text-measures")
    rates = stored(host_rates(measured, "host", "suspect"), "host-rates")
    h, r = measured.alias("h"), rates.select(F.col("host").alias("of_host"), F.col("rate").alias("host_rate"))
    return (h.join(r, F.col("h.host").eqNullSafe(F.col("of_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= most_host_rate))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "host", "host_rate"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge(read_documents(spark, data_dir))
