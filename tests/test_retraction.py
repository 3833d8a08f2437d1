"""Taking back a load: what is restored, what is removed, and what stays."""

from __future__ import annotations

from datetime import timezone

import pytest

from salesflow.plans import core, retraction, runs, views
from tests.builders import at, raw_sales, sale
from tests.test_runs import fresh_root

micros = lambda day: int(at(day).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)

LINES = {
    2: [("S1", "T1", "20240101T100000", "$1.00"), ("S1", "T2", "20240101T110000", "$2.00"), (None, "T3", "20240101T120000", "$3.00")],
    3: [("S1", "T1", "20240102T100000", "$10.00"), ("S1", "T4", "20240105T100000", "$4.00"), (None, "T3", "20240101T120000", "$30.00"), ("S1", "T2", "INVALID", "$9.00")],
    4: [("S1", "T5", "20240103T100000", "$5.00")],
}


def lines(spark, day):
    return raw_sales(spark, [sale(*line, at(day), row=k) for k, line in enumerate(LINES[day], 1)])


def rows(frame):
    return sorted(map(str, frame.select(sorted(frame.columns)).collect()))


@pytest.mark.parametrize("separate_runs", [True, False])
def test_a_load_is_taken_back_for_good(spark, separate_runs):
    wh = runs.Warehouse.at(spark, fresh_root())
    if separate_runs:
        for day in LINES:
            wh.store.append_run("raw_sales", micros(day), lines(spark, day))
    else:
        wh.adopt(raw_sales=lines(spark, 2).union(lines(spark, 3)).union(lines(spark, 4)))
    runs.transform_all(wh, 10, publish=True)
    got = {r.transaction_id: r for r in retraction.retract_load(wh, micros(3), 11).collect()}
    assert {k: (r.action, str(r.retracted_amount), r.restored_amount and str(r.restored_amount)) for k, r in got.items()} == {
        "T1": ("restored", "10.00", "1.00"), "T3": ("restored", "30.00", "3.00"), "T4": ("removed", "4.00", None)}
    want_raw = lines(spark, 2).union(lines(spark, 4))
    for _ in range(2):
        assert rows(wh.raw_sales()) == rows(want_raw) == rows(spark.table("raw.raw_sales").drop("load_run"))
        assert rows(wh.fact_sales()) == rows(core.rebuild_fact_sales(want_raw)) == rows(spark.table("core.fact_sales").drop("transaction_date"))
        assert retraction.retract_load(wh, micros(3), 12).count() == 0
        runs.transform_all(wh, 13, publish=True)


def test_a_stopped_retraction_changes_nothing(spark, monkeypatch):
    wh = runs.Warehouse.at(spark, fresh_root(), {"raw_sales": lines(spark, 2).union(lines(spark, 3))})
    runs.transform_all(wh, 10)
    before = rows(wh.raw_sales()), rows(wh.fact_sales())

    def stop(*_):
        raise KeyboardInterrupt("made up for the test")

    monkeypatch.setattr(wh.store, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        retraction.retract_load(wh, micros(3), 11)
    assert (rows(wh.raw_sales()), rows(wh.fact_sales())) == before and views.retracted_loads(wh.store) == []
