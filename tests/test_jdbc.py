"""The JDBC reader's options and schema conforming (no database is reachable
here, so the read itself is not exercised)."""

from __future__ import annotations

import pytest

from ledgerloom.sources.jdbc import conform, jdbc_options
from ledgerloom.sources.schemas import SCHEMAS


def test_partitioned_options():
    opts = jdbc_options("jdbc:postgresql://db/app", "transactions", "id", 1, 1000, partitions=8)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "8"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:postgresql://db/app", "transactions", "id")


def test_conform_casts_and_fills(spark):
    # Rows made up for the test, shaped like a database result with upper-case names.
    raw = spark.createDataFrame([(1, "u1", "12.5", "expense", "2024-01-02")],
                                "ID long, USER_ID string, AMOUNT string, TYPE string, TRANSACTION_DATE string")
    out = conform(raw, "ledger_entries")
    assert out.schema == SCHEMAS["ledger_entries"] or [f.dataType for f in out.schema.fields] == \
        [f.dataType for f in SCHEMAS["ledger_entries"].fields]
    row = out.first()
    assert str(row["amount"]) == "12.50" and row["category_id"] is None and str(row["transaction_date"]) == "2024-01-02"
