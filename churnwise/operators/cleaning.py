"""Cleaning rules for the raw invoice log.

Each function takes and returns a DataFrame with the invoice-line columns.
The cleaning stage applies them in a fixed order (see ``clean_lines``): the
order matters, because de-duplication runs on normalised text and price repair
uses the de-duplicated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import (
    ADMIN_CODES,
    MISSING_DESCRIPTIONS,
    STANDARD_CODE_PATTERN,
    ntz_literal,
    null_if_nan,
    strip_whitespace,
)
from churnwise.schemas import INVOICE_LINE_COLUMNS

MAX_ABS_PRICE = 25_000.0
MAX_ABS_QUANTITY = 50_000


def typed_lines(raw: DataFrame) -> DataFrame:
    """Invoice lines in the declared column order, with NaN prices as null."""
    return raw.select(*[null_if_nan("price").alias("price") if c == "price" else F.col(c)
                        for c in INVOICE_LINE_COLUMNS])


def drop_anonymous(tx: DataFrame) -> DataFrame:
    """Guest lines (no account number) cannot be attributed to a customer."""
    return tx.filter(F.col("customer_id").isNotNull())


def normalize_description(tx: DataFrame) -> DataFrame:
    """Null and the whole-value texts ``nan`` / ``NaN`` become the empty string."""
    d = F.col("description")
    return tx.withColumn("description",
                         F.when(d.isNull() | d.isin(*MISSING_DESCRIPTIONS), F.lit("")).otherwise(d))


def normalize_stock_code(tx: DataFrame) -> DataFrame:
    """Trim white space around the code; letter case is kept."""
    return tx.withColumn("stock_code", strip_whitespace("stock_code"))


def normalize_text(tx: DataFrame) -> DataFrame:
    return normalize_stock_code(normalize_description(tx))


def is_admin_code(codes=ADMIN_CODES) -> F.Column:
    return F.col("stock_code").isin(*codes)


def drop_admin_codes(tx: DataFrame, codes=ADMIN_CODES) -> DataFrame:
    """Drop postage, bank charges, manual adjustments and test codes."""
    return tx.filter(~is_admin_code(codes))


def is_standard_code(pattern: str = STANDARD_CODE_PATTERN) -> F.Column:
    return F.col("stock_code").rlike(pattern)


def keep_standard_codes(tx: DataFrame, pattern: str = STANDARD_CODE_PATTERN) -> DataFrame:
    """Alternative to the admin list: keep five-digit codes with optional letters."""
    return tx.filter(is_standard_code(pattern))


def dedupe_lines(tx: DataFrame) -> DataFrame:
    """One copy of rows equal in every column (nulls compare equal)."""
    return tx.dropDuplicates()


def needs_price() -> F.Column:
    """Price missing or zero: a candidate for repair."""
    return F.coalesce(F.col("price") == 0, F.lit(True))


def _after(known: F.Column | None, condition: F.Column) -> F.Column:
    """``condition``, tested where ``known`` can be read."""
    return condition if known is None else F.when(known, condition)


def price_fill_table(tx: DataFrame, known: F.Column | None = None) -> DataFrame:
    """Per code, the plain mean of its positive prices (returns included); ``known`` as in ``impute_price``."""
    return (tx.filter(_after(known, F.col("price") > 0))
              .groupBy("stock_code")
              .agg(F.avg("price").alias("fill_price")))


def impute_price(tx: DataFrame, known: F.Column | None = None) -> DataFrame:
    """Zero or missing prices take the code's mean positive price.

    Only the few rows that need a price are joined with the per-code means;
    the priced rows pass through without a shuffle.  The mean table has one
    row per product code; the planner broadcasts it when its size allows.
    Used on already de-duplicated rows by the audit; the cleaning stage itself
    (``clean_lines``) arranges its plan so that one de-duplication feeds both
    the output and the means.

    Where ``tx`` comes from a grouping, ``known`` names one of its results and is true
    of every row: the price tests then stay above the grouping, and all branches read
    one and the same shuffle.
    """
    cols = tx.columns
    fill = price_fill_table(tx, known)
    unpriced = (tx.filter(_after(known, needs_price()))
                  .join(fill, "stock_code", "left")
                  .withColumn("price", F.col("fill_price"))
                  .select(*cols))
    return tx.filter(_after(known, ~needs_price())).unionByName(unpriced)


def keep_priced(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("price") > 0)


def with_monetary_value(tx: DataFrame) -> DataFrame:
    """Signed line value: negative on returns."""
    return tx.withColumn("monetary_value", F.col("quantity") * F.col("price"))


def is_extreme(max_price: float = MAX_ABS_PRICE, max_qty: int = MAX_ABS_QUANTITY) -> F.Column:
    """Absolute price or quantity strictly above its limit; nulls are not extreme."""
    return F.coalesce((F.abs("price") > max_price) | (F.abs("quantity") > max_qty), F.lit(False))


def drop_extremes(tx: DataFrame, max_price: float = MAX_ABS_PRICE,
                  max_qty: int = MAX_ABS_QUANTITY) -> DataFrame:
    return tx.filter(~is_extreme(max_price, max_qty))


def attach_cluster(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tag each line with its product segment; codes without one get -1."""
    return (tx.join(lookup.select("stock_code", F.col("cluster").alias("_segment")),
                    "stock_code", "left")
              .withColumn("cluster", F.coalesce(F.col("_segment"), F.lit(-1)).cast("int"))
              .drop("_segment"))


def customer_lines(raw: DataFrame) -> DataFrame:
    """Lines of known customers with real product codes, text normalised: what the later rules work on."""
    return drop_admin_codes(normalize_text(drop_anonymous(typed_lines(raw))))


def clean_lines(raw: DataFrame, lookup: DataFrame | None = None, learn_until: dt.datetime | None = None,
                prices: DataFrame | None = None) -> DataFrame:
    """The full cleaning rule set, in order.

    1 drop anonymous, 2-3 normalise text, 4 drop admin codes, 5 de-duplicate,
    6 repair prices, 7 keep priced, 8 line value, 9 drop extremes and, with a
    lookup, 10 attach the product segment.

    Lines with a positive price are de-duplicated once: the same aggregate
    feeds both the output and the per-code mean prices.  It also carries the
    extreme-value flag, so dropping extremes filters on an aggregate result
    and cannot be pushed beneath the shared de-duplication.  Lines without a
    price are de-duplicated apart (they can never equal a priced line) and
    take the mean of their code.  Negative prices never survive step 7.

    With ``learn_until``, mean prices come from lines up to that time only, also where
    they repair later lines; a code without an earlier price repairs none.  With ``prices``
    (stock_code, fill_price) they are taken from there, for a log that holds some customers only.
    """
    cols = list(INVOICE_LINE_COLUMNS)
    tx = customer_lines(raw)
    # (a null code never passes the admin-code test; saying so here matches the
    # filter the planner infers for the mean branch's join, keeping both equal)
    priced = (tx.filter((F.col("price") > 0) & F.col("stock_code").isNotNull())
                .groupBy(*cols).agg(F.max(is_extreme()).alias("_extreme")))
    # Referencing the flag keeps it in this copy of the aggregate, so both
    # branches read the very same de-duplication (one exchange, reused).
    known = F.col("_extreme").isNotNull()
    if learn_until is not None:
        known = known & (F.col("invoice_date") <= ntz_literal(learn_until))
    fill = prices or priced.groupBy("stock_code").agg(F.avg(F.when(known, F.col("price"))).alias("fill_price"))
    repaired = (dedupe_lines(tx.filter(needs_price()))
                  .join(fill, "stock_code")
                  .withColumn("price", F.col("fill_price"))
                  .filter(F.col("price").isNotNull() & ~is_extreme())
                  .select(*cols))
    kept = priced.filter(~F.col("_extreme")).select(*cols).unionByName(repaired)
    out = with_monetary_value(kept)
    if lookup is not None:
        out = attach_cluster(out, lookup).select(*cols, "monetary_value", "cluster")
    return out


def net_returned_pairs(tx: DataFrame) -> DataFrame:
    """(customer, code) pairs whose summed quantity is not positive.

    Such a pair bought and returned the same product; its lines say nothing
    about the product's normal demand.
    """
    return (tx.groupBy("customer_id", "stock_code")
              .agg(F.sum("quantity").alias("net_quantity"),
                   F.count(F.lit(1)).alias("line_count"),
                   F.sum("monetary_value").alias("net_value"))
              .filter(F.col("net_quantity") <= 0))


def drop_net_returned_pairs(tx: DataFrame) -> DataFrame:
    """Lines of the clean log minus every line of a net-returned pair.

    The lines are shuffled once, by pair, and each pair's sum is taken beside its lines.
    Lines without a customer or code belong to no pair and stay.
    """
    pair = ["customer_id", "stock_code"]
    returned = (F.col("_net") <= 0) & F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull()
    return (tx.withColumn("_net", F.sum("quantity").over(Window.partitionBy(*pair)))
              .filter(~F.coalesce(returned, F.lit(False))).select(*pair, *[c for c in tx.columns if c not in pair]))
