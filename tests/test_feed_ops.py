"""Feed transforms against reference SQL on the standard tables and the odd ones."""
from __future__ import annotations

import pytest

from admill.jobs import feed as J
from conftest import assert_same_rows, duck

CASES = [
    (J.feed_window_candidates, J.FEED_WINDOW_CANDIDATES_SQL),
    (J.feed_date_rejects, J.FEED_DATE_REJECTS_SQL),
    (J.ledger_left_join, J.LEDGER_LEFT_JOIN_SQL),
    (J.unsent_commissions, J.UNSENT_COMMISSIONS_SQL),
    (J.suppressed_commissions, J.SUPPRESSED_COMMISSIONS_SQL),
    (J.upload_rows, J.UPLOAD_ROWS_SQL),
    (J.ledger_reconciliation, J.LEDGER_RECONCILIATION_SQL),
    (J.feed_publisher_daily, J.FEED_PUBLISHER_DAILY_SQL),
    (J.partner_file_lines, J.PARTNER_FILE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same_rows(job(spark, tables), duck(tables, sql))
