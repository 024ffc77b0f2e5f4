"""Laws of the watchlist, of measured cadence and of segments that outlive their fit."""

import datetime as dt

from pyspark.sql import functions as F

from churnwise.operators import cleaning as C
from churnwise.operators import features as FE
from churnwise.plans import customers, retention, segmentation
from churnwise.plans.cleaning import prepared
from churnwise.schemas import INVOICE_LINES
from churnwise.sources.tables import read_cadence_policy


def test_watchlist_holds_silent_customers_whose_window_is_open(spark, sf0001):
    clean = prepared(spark, sf0001).toPandas()
    today, sales = clean.invoice_date.max(), clean[clean.quantity > 0]
    last = sales.groupby("customer_id").invoice_date.max()
    features = FE.customer_features(prepared(spark, sf0001), today.to_pydatetime(), read_cadence_policy(spark, sf0001),
                                    keep_cadence=True).toPandas().set_index("customer_id")
    want = {}
    for customer, row in features.iterrows():
        left = last[customer] + dt.timedelta(days=int(row.window_days)) - today
        if row.cluster_median_delta > 1 and left >= dt.timedelta(0):
            want[customer] = left.days
    found = {r["customer_id"]: r["days_left"] for r in retention.retention_watchlist(spark, sf0001).collect()}
    assert found == want and found


def test_longer_measured_windows_never_make_churners(spark, sf0001):
    rows = retention.relabel_with_measured_cadence(spark, sf0001)
    given = customers.churn_labels(spark, sf0001).select("customer_id", F.col("window_days").alias("given"))
    both = rows.join(given, "customer_id")
    assert rows.count() == given.count() == both.count()
    assert both.where("window_days >= given and is_churned > previous_is_churned").isEmpty()
    assert both.where("window_days <= given and is_churned < previous_is_churned").isEmpty()


def test_segments_are_renumbered_by_gap_and_reused_for_a_grown_log(spark, sf0001):
    fitted = segmentation.segment_products(spark, sf0001)
    rows = segmentation.segment_cadence_renumbered(spark, sf0001)
    ids = sorted(rows.select("cluster", "fitted_cluster", "median_gap").distinct().collect())
    assert [r["cluster"] for r in ids] == list(range(fitted.first()["k"]))
    gaps = [r["median_gap"] for r in ids if r["median_gap"] is not None]
    assert gaps == sorted(gaps) and rows.count() == fitted.count()

    profiles = segmentation.product_profiles(spark, sf0001)
    again = segmentation.place_in_saved_segments(spark, profiles, segmentation.fit_path(spark, sf0001))
    stored = {r["stock_code"]: r["cluster"] for r in fitted.collect()}
    assert {r["stock_code"]: r["cluster"] for r in again.collect()} == stored

    grown = segmentation.resegment_with_saved_model(spark, sf0001).collect()
    assert {r["stock_code"]: r["previous_cluster"] for r in grown if r["previous_cluster"] is not None} == stored
    assert all((r["cluster"] is None) == (r["z_price"] is None) for r in grown)


def test_leak_free_matrix_ignores_later_lines_but_for_the_label(spark, sf0001):
    clean = prepared(spark, sf0001)
    snapshot = FE.snapshot_of(clean)
    rows = customers.leak_free_customer_matrix(spark, sf0001).toPandas()
    spends = [c for c in rows.columns if c.startswith("spend_cluster_")]
    assert len(spends) == 7 and (rows[spends].sum(axis=1) - rows.lifetime_spend).abs().max() < 1e-6
    sales = clean.where("quantity > 0").select("customer_id", "invoice_date").toPandas()
    later = sales[sales.invoice_date > snapshot].groupby("customer_id").invoice_date.min()
    for r in rows.itertuples():
        back = r.customer_id in later and later[r.customer_id] <= snapshot + dt.timedelta(days=r.window_days)
        assert r.is_churned == (not back)


def test_prices_are_repaired_from_earlier_lines_only(spark):
    line = lambda invoice, code, day, price: (invoice, code, "MUG", 1, dt.datetime(2020, 1, day), price, 7, "France")
    raw = spark.createDataFrame([line("1", "10001", 1, 2.0), line("2", "10001", 9, 4.0), line("3", "10001", 9, 0.0),
                                 line("4", "10002", 9, 5.0), line("5", "10002", 1, None)], INVOICE_LINES)
    price = lambda **how: {r["invoice"]: r["price"] for r in C.clean_lines(raw, **how).collect()}
    assert price() == {"1": 2.0, "2": 4.0, "3": 3.0, "4": 5.0, "5": 5.0}
    assert price(learn_until=dt.datetime(2020, 1, 5)) == {"1": 2.0, "2": 4.0, "3": 2.0, "4": 5.0}
