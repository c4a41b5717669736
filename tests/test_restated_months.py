"""The corrected cash-flow mart equals one built anew; only moved months are restated."""

from __future__ import annotations

from pyspark.testing import assertDataFrameEqual

from ledgerloom.operators import changes, trends, warehouse
from ledgerloom.sources.tables import Tables
from tests.helpers import folder


def test_corrected_mart_equals_a_new_one(spark, data_root):
    t = Tables(spark, folder(data_root, "sf0.001"))
    old = warehouse.mart_cashflow(t.ledger_entries).checkpoint()
    new = warehouse.mart_cashflow(changes.apply_change_log(t.ledger_entries, t.change_log, "transactions")).checkpoint()
    restated = trends.restated_months(old, new).checkpoint()
    assertDataFrameEqual(trends.corrected_mart(old, restated), new)
    before, after = ({(row.user_id, row.month_start): row for row in mart.collect()} for mart in (old, new))
    change = {key: "added" if key not in before else "removed" if key not in after else "changed"
              for key in before.keys() | after.keys() if before.get(key) != after.get(key)}
    assert {(row.user_id, row.month_start): row.change for row in restated.collect()} == change
    assert {"added", "changed"} <= set(change.values()) and len(change) < len(after)
    assert trends.restated_months(new, new).count() == 0
