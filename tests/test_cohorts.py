"""Cohorts from hand-made answers whose results are worked out in the comments."""

import math

import pytest

from tidemark.operators import cleaning as C
from tidemark.plans import survey as SV


@pytest.fixture(scope="module")
def sleepers(spark):
    rows = [("a", 1, "female", 30, 6.0, 0), ("a", 2, "male", 40, 8.0, 10), ("a", 2, "male", 40, 8.0, 10),
            ("b", 2, None, None, 10.0, 20), ("a", 4, "male", 50, 30.0, 5), ("a", 5, "male", 60, 7.0, 31),
            ("a", 6, "female", 70, None, 3)]
    return spark.createDataFrame(rows, "survey_yr string, id long, gender string, age int, "
                                       "sleep_hrs_night double, days_ment_hlth_bad int")


def test_sleep_cohort_values(sleepers):
    got = {(r.survey_yr, r.id): r for r in SV.clean_sleep_cohort(sleepers).collect()}
    # Plausible sleep is 6, 7, 8, 10: the 1 % and 99 % quantiles are 6.03 and 9.94.
    sleep = {("a", 1): 6.03, ("a", 2): 8.0, ("b", 2): 9.94}
    assert {k: r.sleep_hrs_night for k, r in got.items()} == pytest.approx(sleep)
    mean = sum(sleep.values()) / 3
    deviation = math.sqrt(sum((x - mean) ** 2 for x in sleep.values()) / 3)
    assert {k: r.sleep_hrs_night_z for k, r in got.items()} == pytest.approx({k: (x - mean) / deviation for k, x in sleep.items()})
    assert got["a", 2].sleep_hrs_night_minmax == pytest.approx(1.97 / 3.91)
    assert [got[k].days_ment_hlth_bad_minmax for k in sleep] == [0, 0.5, 1]
    assert got["b", 2].days_ment_hlth_bad_z == pytest.approx(10 / math.sqrt(200 / 3))


def test_sleep_audit_counts(sleepers):
    assert sorted(map(tuple, SV.sleep_cleaning_audit(sleepers).collect())) == [
        (1, "read", 7, 1, 0), (2, "deduplicated", 6, 1, 0), (3, "range_checked", 6, 2, 1),
        (4, "winsorised", 6, 2, 1), (5, "complete", 3, 0, 0)]


def test_behavior_cohort_values(spark):
    rows = [("a", 1, "female", 30, " Yes", 18, 1, 0), ("a", 2, "male", 40, "y", 20, 3, None),
            ("a", 3, "male", 50, "NO", 20, 5, 1), ("a", 4, "male", 25, "yes", 30, 2, 1),
            ("a", 5, "male", 60, "yes", 7, 2, 1), ("a", 6, "female", None, "Y", 22, -1, 5),
            ("a", 7, "male", 33, "yes", 19, -2, None), ("a", 8, "male", 33, None, 19, 2, 2)]
    df = spark.createDataFrame(rows, "survey_yr string, id long, gender string, age int, sex_ever string, "
                                     "sex_age int, sex_num_partn_life int, sex_num_part_year int")
    got = {r.id: r for r in SV.clean_behavior_cohort(df).collect()}
    # 3 and 8 answer no or nothing, 4 and 5 give impossible ages, 7 has no plausible count.
    assert set(got) == {1, 2, 6} and all(r.sex_ever for r in got.values())
    assert [got[i].sex_num_partn_life for i in (1, 2)] == pytest.approx([1.02, 2.98]) and got[6].sex_num_partn_life is None
    assert [got[i].sex_num_part_year for i in (1, 6)] == pytest.approx([0.05, 4.95]) and got[2].sex_num_part_year is None
    assert got[2].sex_num_partn_life_log1p == pytest.approx(math.log(3.98))
    assert [got[i].sex_age_z for i in (1, 2, 6)] == pytest.approx([-2 / math.sqrt(8 / 3), 0, 2 / math.sqrt(8 / 3)])


def test_surviving_duplicates_lean_to_no_side(spark):
    rows = [(i, answer) for i in range(400) for answer in (None, 1)]
    out = C.dedupe_by_key(spark.createDataFrame(rows, "id long, answer int"), ["id"]).collect()
    assert len(out) == 400 and 140 < sum(r.answer is None for r in out) < 260
