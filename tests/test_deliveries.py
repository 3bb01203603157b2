"""Loading deliveries that replace the days they contain."""

import datetime as dt

from spendlens.sources.sinks import delivered, load_delivery, write_table


def test_a_delivery_replaces_its_days_alone(spark, tmp_path):
    store, day = str(tmp_path), lambda n: dt.date(2026, 4, n)
    rows = lambda *r: spark.createDataFrame(r, "day date, cost double")
    stored = lambda: sorted(((r.day.day if r.day else 0), r.cost, r.delivery) for r in delivered(spark, store, rows(), "day").collect())
    load_delivery(rows((day(1), 1.0), (day(1), 1.0), (day(2), 2.0), (None, 9.0)), store, 1, "day")
    load_delivery(rows((day(2), 5.0), (day(3), 3.0)), store, 2, "day")
    want = [(0, 9.0, 1), (1, 1.0, 1), (1, 1.0, 1), (2, 5.0, 2), (3, 3.0, 2)]
    assert stored() == want
    load_delivery(rows((day(2), 5.0), (day(3), 3.0)), store, 2, "day")
    load_delivery(rows(), store, 3, "day")
    write_table(rows((day(1), 7.0)), f"{store}/rows/load=load-broken", ["day"])  # a load that broke off before its days were listed
    assert stored() == want
