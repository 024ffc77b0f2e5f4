"""The cleaning and customer stages against their DuckDB reference SQL."""

import pytest

from churnwise.plans import cleaning, customers
from tests.compare import assert_frames_match, duck

CASES = [
    ("prepare_transactions", cleaning.prepare_transactions, cleaning.PREPARE_TRANSACTIONS_SQL),
    ("cleaning_audit", cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    ("rejected_lines", cleaning.rejected_lines, cleaning.REJECTED_LINES_SQL),
    ("snapshot_boundary", customers.snapshot_boundary, customers.SNAPSHOT_BOUNDARY_SQL),
    ("modal_country", customers.modal_country, customers.MODAL_COUNTRY_SQL),
    ("customer_features", customers.customer_features, customers.CUSTOMER_FEATURES_SQL),
    ("churn_labels", customers.churn_labels, customers.CHURN_LABELS_SQL),
    ("customer_matrix", customers.customer_matrix, customers.CUSTOMER_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_frames_match(job(spark, sf001).toPandas(), duck(sf001).execute(sql).df())


def test_rejected_lines_account_for_every_raw_row(spark, sf0001):
    audit = {r["step"]: r for r in cleaning.cleaning_audit(spark, sf0001).collect()}
    rejected = cleaning.rejected_lines(spark, sf0001)
    by_reason = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert by_reason.get("anonymous", 0) == audit["drop_anonymous"]["rows_removed"]
    assert by_reason.get("admin_code", 0) == audit["drop_admin_codes"]["rows_removed"]
    assert by_reason.get("duplicate", 0) == audit["dedupe"]["rows_removed"]
    assert by_reason.get("unpriced", 0) == audit["keep_priced"]["rows_removed"]
    assert by_reason.get("extreme", 0) == audit["drop_extremes"]["rows_removed"]
    clean_rows = cleaning.prepare_transactions(spark, sf0001).count()
    assert rejected.count() + clean_rows == audit["raw"]["rows_after"]
