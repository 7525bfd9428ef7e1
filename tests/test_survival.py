"""The survival curve against a plain computation and a DuckDB statement."""

import datetime as dt
import math
import os
import random

import pytest

from conftest import assert_same_rows, data_root
from failscope.plans import reports

SCHEMA = "model int, entry double, exit double, failed boolean"


def test_survival_equals_a_plain_product(spark):
    rng = random.Random(2)
    disks = [(rng.randint(1, 2), float(a), float(a + rng.randint(0, 40)), rng.random() < 0.4) for a in (rng.randint(1, 60) for _ in range(400))]
    disks.append((3, 5.0, 9.0, True))  # nobody outlives the only disk of its model
    got = {(r.model, r.age_hours): r for r in reports.survival_curve(spark.createDataFrame(disks, SCHEMA).repartition(5)).collect()}
    assert set(got) == {(m, end) for m, _, end, failed in disks if failed}
    share = {}
    for model, age in sorted(got):
        failures = sum(d[0] == model and d[3] and d[2] == age for d in disks)
        at_risk = sum(d[0] == model and d[1] <= age <= d[2] for d in disks)
        share[model] = share.get(model, 1.0) * (1 - failures / at_risk)
        r = got[model, age]
        assert (r.failures, r.at_risk) == (failures, at_risk) and math.isclose(r.survival, share[model], abs_tol=1e-12)
    assert got[3, 9.0].survival == 0
    assert reports.survival_curve(spark.createDataFrame([], SCHEMA)).count() == 0


def test_readings_after_the_first_fault_do_not_count(spark):
    day = lambda n: dt.date(2025, 3, n)
    readings = spark.createDataFrame(
        [("a", 1, day(n), float(n)) for n in (1, 2, 3, 4)] + [("a", 1, day(2), 0.0), ("late", 1, day(9), 7.0), ("fine", 1, day(1), None), ("fine", 1, day(2), 8.0)],
        "serial_number string, model int, dt date, smart_9raw double")
    faults = spark.createDataFrame([("a", 1, day(3)), ("a", 1, day(4)), ("late", 1, day(8))], "serial_number string, model int, fault_time date")
    assert sorted(tuple(r) for r in reports.watched_ages(readings.unionByName(readings), faults).collect()) == [
        ("a", 1, 1.0, 3.0, True), ("fine", 1, 8.0, 8.0, False)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_disk_survival_curve(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same_rows(reports.disk_survival_curve(spark, folder), reports.DISK_SURVIVAL_CURVE_SQL, folder)
