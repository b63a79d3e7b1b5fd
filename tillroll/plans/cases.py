"""Case files: incident reports, interviews and who was seen at which social event."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import contains_ignore_case, equals_ignore_case
from tillroll.sources.tables import Tables


def _named(fragments: Sequence[str]) -> Column:
    """The name contains any of the fragments, in any case."""
    return reduce(lambda a, b: a | b, [contains_ignore_case("name", f) for f in fragments], F.lit(False))


def incident_lookup(
    spark: SparkSession, root: str, day: int = 20230314, city: str = "Cedar Sound"
) -> DataFrame:
    """Incident reports of one yyyymmdd day in one city (case and surrounding blanks ignored)."""
    reports = Tables(spark, root).incident_reports
    return reports.where((F.col("incident_date") == day) & equals_ignore_case("city", city)).distinct()


def person_statements(
    spark: SparkSession, root: str, ids: Sequence[int] = (), names: Sequence[str] = ("ren",)
) -> DataFrame:
    """What people said in their interviews, chosen by id or by a part of their name."""
    t = Tables(spark, root)
    chosen = t.people.where(F.col("id").isin(list(ids)) | _named(names)).select(F.col("id").alias("person_id"), "name")
    return chosen.join(t.interviews.select("person_id", "transcript"), "person_id")


def person_income(spark: SparkSession, root: str, name: str = "ren") -> DataFrame:
    """The annual income that people gave at their interview; null when unknown."""
    t = Tables(spark, root)
    chosen = t.people.where(_named([name])).select(F.col("id").alias("person_id"), "name")
    return chosen.join(t.interviews.select("person_id", "annual_income"), "person_id", "left")


def event_attendance(
    spark: SparkSession, root: str, names: Sequence[str] = ("ren", "ana"), day: int = 20230617
) -> DataFrame:
    """Social events at which people of any of the names were seen on one yyyymmdd day."""
    t = Tables(spark, root)
    chosen = t.people.where(_named(names)).select(F.col("id").alias("person_id"), "name")
    seen = t.social_checkins.where(F.col("event_date") == day).distinct()
    return chosen.join(seen, "person_id").select("person_id", "name", "event_name", "event_date")


def cohort_activity(
    spark: SparkSession,
    root: str,
    height_from: int = 65,
    height_to: int = 67,
    gender: str = "female",
    hair_color: str = "red",
    car_make: str = "Voltara",
    car_model: str = "Model E",
) -> DataFrame:
    """People whose licence fits a profile, each with the social events they were seen at.

    Someone seen nowhere appears once, with a null event."""
    t = Tables(spark, root)
    exact = {"gender": gender, "hair_color": hair_color, "car_make": car_make, "car_model": car_model}
    fits = reduce(lambda a, b: a & b, [F.col(c) == v for c, v in exact.items()], F.col("height").between(height_from, height_to))
    licences = t.licences.where(fits).select(F.col("id").alias("license_id"))
    cohort = t.people.join(licences, "license_id", "left_semi").select(F.col("id").alias("person_id"), "name")
    return cohort.join(t.social_checkins.distinct(), "person_id", "left").select("person_id", "name", "event_date", "event_name")
