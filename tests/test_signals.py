"""Split purchases around the ends of periods, on made-up contracts."""

from __future__ import annotations

from datetime import datetime, timedelta

from hydrotrust import schemas
from hydrotrust.operators.signals import CALL, split_purchases


def test_sets_reach_across_periods_but_not_beyond_thirty_days(spark):
    start = datetime(2020, 1, 1)
    after = {1: 0, 2: 0, 3: 30, 4: 60.0001, 5: 75, 6: 90}
    rows = []
    for key, days in after.items():
        row = dict.fromkeys(schemas.TENDERS.fieldNames()) | {
            "contract_id": key, "country": "XA", "buyer_name": "Água" if key % 2 else "AGUA", "bidder_name": "b",
            "tender_cpvs": f"45{key}", CALL: start + timedelta(days=days), "tender_finalprice": None if key < 3 else float(key),
        }
        rows.append(tuple(row.values()))
    rows.append((7, *rows[0][1:5], None, *rows[0][6:]))  # no buyer
    found = {r.contract_id: tuple(r)[1:] for r in split_purchases(spark.createDataFrame(rows, schemas.TENDERS)).collect()}
    assert found == {
        1: (2, start, 0.0, None),
        2: (2, start, 0.0, None),
        3: (3, start, 3.0, 3.0),
        5: (2, start + timedelta(days=60.0001), 9.0, 5.0),
        6: (3, start + timedelta(days=60.0001), 15.0, 6.0),
    }
