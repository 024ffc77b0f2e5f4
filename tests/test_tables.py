"""How the input tables are read."""

from churnwise.session import SCAN_BYTES
from churnwise.sources.tables import read_invoice_lines


def test_lines_are_read_in_small_parts_unless_the_session_says_otherwise(spark, sf0001):
    usual, own = spark.newSession(), spark.newSession()
    own.conf.set(SCAN_BYTES, "64m")
    for session in (usual, own):
        read_invoice_lines(session, sf0001)
    assert (usual.conf.get(SCAN_BYTES), own.conf.get(SCAN_BYTES)) == ("16m", "64m")
