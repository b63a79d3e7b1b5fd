"""Case-file searches on invented people, licences and activity rows."""

import pytest

from tillroll.plans import cases
from tables import write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    people = [
        (1, "Karen Doe", 11, 5, "Main St", "001"), (2, "Ana Ruiz", None, 7, "Main St", "002"), (3, "Bo Brenner", 13, 9, "Oak Ave", "003"),
    ]
    licences = [
        (11, 30, 66, "blue", "red", "female", "H42", "Voltara", "Model E"),
        (13, 30, 64, "blue", "red", "female", "H43", "Voltara", "Model E"),
    ]
    seen = [(1, "Gala", 20240115), (1, "Gala", 20240115), (1, "Gala", 20240116), (2, "Fair", 20240115), (3, "Fair", 20240115)]
    reports = [
        (1, 20240118, "theft", "x", "CEDAR SOUND "), (1, 20240118, "theft", "x", "CEDAR SOUND "),
        (2, 20240118, "theft", "y", "other"), (3, 20240119, "theft", "z", "Cedar Sound"), (4, 20240118, "theft", None, None),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("cases")), {
        "people": people, "licences": licences, "social_checkins": seen, "incident_reports": reports,
        "interviews": [(1, "saw a car", 52000), (2, None, 0)],
    })


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_events_attended_applies_the_day_to_every_name(spark, root):
    found = _rows(cases.event_attendance(spark, root, ["KAREN", "ana"], 20240115))
    assert found == [(1, "Karen Doe", "Gala", 20240115), (2, "Ana Ruiz", "Fair", 20240115)]


def test_income_is_null_when_unknown(spark, root):
    assert _rows(cases.person_income(spark, root, "REN")) == [(1, "Karen Doe", 52000), (3, "Bo Brenner", None)]


def test_statements_by_id_or_name(spark, root):
    assert _rows(cases.person_statements(spark, root, ids=[2], names=["doe"])) == [(1, "Karen Doe", "saw a car"), (2, "Ana Ruiz", None)]


def test_cohort_lists_each_event_once_and_keeps_people_without_any(spark, root):
    assert _rows(cases.cohort_activity(spark, root)) == [(1, "Karen Doe", 20240115, "Gala"), (1, "Karen Doe", 20240116, "Gala")]
    assert _rows(cases.cohort_activity(spark, root, height_from=64, height_to=64)) == [(3, "Bo Brenner", 20240115, "Fair")]


def test_reports_match_day_and_city_ignoring_case(spark, root):
    assert [r.report_id for r in cases.incident_lookup(spark, root, 20240118, " cedar sound").collect()] == [1]
