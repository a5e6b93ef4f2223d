"""Weekly retention of file users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .files import FILE_EVENT_PARSE_SQL, parse_file_events, read_file_events


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """For users who first appeared in one week (``cohort``), how many are active in each ``week``; weeks begin on Monday.

    A user is reduced to the weeks with an event first, so a busy one is a row per week.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    active = events.filter(F.col("username").isNotNull()).select("username", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("username"))
    users = active.withColumn("cohort", first).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("users"))
    # All users of a cohort are active in its first week.
    return users.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort"))).select("cohort", "week", "users", "cohort_users")


def file_user_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the file users who first appeared in a week, how many are active in it and in each later one."""
    return weekly_cohorts(parse_file_events(read_file_events(spark, base_dir), ("username",)))


FILE_USER_COHORTS_SQL = f"""
WITH e AS (SELECT DISTINCT username, CAST(date_trunc('week', event_time) AS DATE) AS week FROM ({FILE_EVENT_PARSE_SQL}) WHERE username IS NOT NULL),
c AS (SELECT username, min(week) AS cohort FROM e GROUP BY username),
n AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort)
SELECT cohort, week, count(*) AS users, cohort_users FROM e JOIN c USING (username) JOIN n USING (cohort) GROUP BY ALL
"""
