"""Users per latest favourite colour, from free-text votes 'user,colour'.

A vote line is lower-cased and split on commas (trailing empty pieces
dropped). A line without a comma is ignored; a line that cannot give two
pieces is quarantined. A pair is kept only when its colour is on the
allow-list, compared exactly (nothing is trimmed). Each kept pair replaces its
user's colour; the colour table counts users per current colour, and a user
who moves is retracted from the old colour before being added to the new one,
so a colour can fall back to zero and stays in the table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import split_drop_trailing
from ..operators.scan import Running, running
from ..operators.tap import tap
from ..session import use_utc
from ..sources.records import arrival_struct, distinct_records, offset_chunk, read_topic

TOPIC = "color_votes"
# The colours a vote may name, compared exactly after lower-casing.
VALID_COLOURS = ("red", "green", "blue", "black")
CHANGE_CHUNK_OFFSETS = 1 << 14


def read_votes(spark: SparkSession, base_dir: str, *more: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, base_dir, TOPIC, ["value", "partition", "offset", *more])


def split_votes(records: DataFrame) -> DataFrame:
    """Add pieces, user, colour, kept (valid pair) and reject reason per record."""
    lv = F.lower(F.col("value"))
    pieces = split_drop_trailing(lv, ",")
    has_comma = lv.contains(",")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(has_comma & (F.size(pieces) < 2), F.lit("too_few_fields"))
    )
    user = F.get(pieces, 0)
    colour = F.get(pieces, 1)
    kept = reason.isNull() & has_comma & colour.isin(*VALID_COLOURS)
    return records.withColumns({
        "user": F.when(kept, user), "colour": F.when(kept, colour),
        "kept": F.coalesce(kept, F.lit(False)), "reason": reason,
    })


def valid_votes(records: DataFrame) -> DataFrame:
    """Kept (user, colour) pairs with partition and offset; a record's copies stay."""
    return split_votes(records).filter(F.col("kept")).select("partition", "offset", "user", "colour")


def kept_votes(records: DataFrame) -> DataFrame:
    """Kept (user, colour) pairs, one per record: partition, offset, user, colour."""
    return distinct_records(valid_votes(records))


def vote_rejects(records: DataFrame) -> DataFrame:
    """Vote lines that cannot be split into a user and a colour, value unchanged."""
    s = split_votes(records).filter(F.col("reason").isNotNull())
    return distinct_records(s.select("partition", "offset", "value", "reason"))


def latest_colours(kept: DataFrame) -> DataFrame:
    """Each user's latest kept colour, with that record's partition and offset.

    ``max_by`` over arrival order is combined map-side, so a prolific voter
    costs one row per map task in the shuffle, and copies cannot change it.
    """
    last = F.max_by(F.struct("colour", "partition", "offset"), arrival_struct())
    return kept.groupBy("user").agg(last.alias("l")).select("user", "l.colour", "l.partition", "l.offset")


def colour_counts(kept: DataFrame) -> DataFrame:
    """Users per current colour, with every colour ever kept present (possibly 0).

    One aggregate per user gives both its latest colour and the few colours it ever named; copies of
    a record change neither.
    """
    users = kept.groupBy("user").agg(F.max_by("colour", arrival_struct()).alias("latest"), F.collect_set("colour").alias("named"))
    named = users.select("latest", F.explode("named").alias("colour"))
    return named.groupBy("colour").agg(F.count_if(F.col("colour") == F.col("latest")).alias("users"))


def colour_changes(kept: DataFrame, chunk_offsets: int = CHANGE_CHUNK_OFFSETS) -> DataFrame:
    """Every change of the colour table: a retraction (seq 0) then an addition (seq 1).

    The user's previous colour is a running 'last value before' per user; the
    colour counts are running sums of +1/-1 per colour. Both scans are cut
    into offset chunks, so neither a prolific user nor a colour shared by a
    large share of users lands in a single task.
    """
    with_old = running(
        kept, keys=["user"], order=["offset", "partition"], chunk=offset_chunk(chunk_offsets),
        specs=[Running("last", F.col("colour"), "old", inclusive=False)],
    )
    events = with_old.select(
        "partition", "offset",
        F.inline(F.filter(
            F.array(
                F.struct(F.lit(0).alias("seq"), F.col("old").alias("colour"), F.lit(-1).alias("weight")),
                F.struct(F.lit(1).alias("seq"), F.col("colour").alias("colour"), F.lit(1).alias("weight")),
            ),
            lambda e: e["colour"].isNotNull(),
        )),
    )
    counted = running(
        events, keys=["colour"], order=["offset", "partition", "seq"], chunk=offset_chunk(chunk_offsets),
        specs=[Running("sum", F.col("weight").cast("long"), "users")],
    )
    return counted.select("partition", "offset", "seq", "colour", "users")


def daily_colours(votes: DataFrame) -> DataFrame:
    """Users per colour at the end of each day: day, colour, users; ``votes`` has day, user, colour, partition and offset.

    A user's votes of one day are first reduced to the last of them and the colours named, which copies
    don't change. A user then has at most a row per day, and so has a colour once the moves are added up.
    """
    vote = F.struct("offset", "partition", "colour")
    days = votes.groupBy("user", "day").agg(F.max(vote).alias("last"), F.collect_set("colour").alias("named"))
    # Records of an earlier day can arrive after those of a later one, so the last vote so far is a maximum.
    so_far = Window.partitionBy("user").orderBy("day")
    now = F.max("last").over(so_far.rowsBetween(Window.unboundedPreceding, 0))["colour"]
    before = F.max("last").over(so_far.rowsBetween(Window.unboundedPreceding, -1))["colour"]
    moves = days.select("day", "named", before.alias("before"), now.alias("now"))
    # Each colour gets a row for each day, so that days on which it gains and loses nobody count too.
    colours = F.array(*[F.struct(F.lit(c).alias("colour"), (F.count_if(F.col("now") == c) - F.count_if(F.col("before") == c)).alias("gained"),
                                 F.max(F.array_contains("named", c)).alias("named")) for c in VALID_COLOURS])
    steps = moves.groupBy("day").agg(colours.alias("colours")).select("day", F.inline("colours"))
    until = Window.partitionBy("colour").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("day", "colour", F.sum("gained").over(until).alias("users"), F.max("named").over(until).alias("known")).filter("known").drop("known")


def log_change(row) -> None:
    """Side action for each colour change: one line in the log of the executor."""
    print("colour change", row, file=sys.stderr)


# Queries over a folder of topic dumps ---------------------------------------------------------


def color_vote_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, re-keyed votes: partition, offset, user and valid colour."""
    return kept_votes(read_votes(spark, base_dir))


def color_vote_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of vote lines that cannot be split into user and colour."""
    return vote_rejects(read_votes(spark, base_dir))


def latest_user_color(spark: SparkSession, base_dir: str) -> DataFrame:
    """The intermediate user table: each user's latest valid colour."""
    return latest_colours(valid_votes(read_votes(spark, base_dir)))


def color_preference_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of users whose latest valid vote is each colour."""
    return colour_counts(valid_votes(read_votes(spark, base_dir)))


def color_preference_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of users whose latest valid vote was each colour, at the end of each day (UTC, by broker time) with a valid vote."""
    kept = split_votes(read_votes(spark, base_dir, "timestamp")).filter(F.col("kept"))
    return daily_colours(kept.select(F.to_date("timestamp").alias("day"), "user", "colour", "partition", "offset"))


def color_preference_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of the colour count table, retractions included."""
    return colour_changes(kept_votes(read_votes(spark, base_dir)))


def tap_color_changes(spark: SparkSession, base_dir: str, observation: Observation | None = None,
                      action: Callable = log_change) -> DataFrame:
    """Colour changes passed on unchanged while counted in ``observation`` and given to ``action`` one by one."""
    return tap(color_preference_changes(spark, base_dir), observation or Observation("colour_changes"), action)


def run_tap_job(spark: SparkSession, input_dir: str, output_dir: str) -> int:
    """Batch entry point: store the colour changes, log each, and report how many there were."""
    observation = Observation("colour_changes")
    tap_color_changes(spark, input_dir, observation).write.mode("overwrite").parquet(f"{output_dir}/color_preference_changes")
    return observation.get["rows"]


def run_preference_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Batch entry point: quarantine, cleaned votes keyed by user, and the colour table."""
    records = read_votes(spark, input_dir)
    vote_rejects(records).write.mode("overwrite").parquet(f"{output_dir}/color_vote_rejects")
    kept = kept_votes(records)
    kept.write.mode("overwrite").parquet(f"{output_dir}/user_votes")
    stored = spark.read.parquet(f"{output_dir}/user_votes")
    colour_counts(stored).write.mode("overwrite").parquet(f"{output_dir}/color_preference_count")


# DuckDB statements that state the same results over the raw topic tables -------------------

_VOTES_SQL = r"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM color_votes),
l AS (
  SELECT *, regexp_replace(lower(replace(value, 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS lv FROM r),
s AS (
  SELECT *, CASE WHEN regexp_replace(lv, ',+$', '') = '' THEN [] ELSE string_split(regexp_replace(lv, ',+$', ''), ',') END AS pieces
  FROM l),
k AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN contains(lv, ',') AND len(pieces) < 2 THEN 'too_few_fields' END AS reason,
    pieces[1] AS "user", pieces[2] AS colour
  FROM s),
kept AS (
  SELECT "partition", "offset", "user", colour FROM k
  WHERE reason IS NULL AND contains(lv, ',') AND colour IN ('red', 'green', 'blue', 'black'))
"""

COLOR_VOTE_PARSE_SQL = _VOTES_SQL + "SELECT * FROM kept"

COLOR_VOTE_REJECTS_SQL = _VOTES_SQL + """SELECT "partition", "offset", value, reason FROM k WHERE reason IS NOT NULL"""

LATEST_USER_COLOR_SQL = _VOTES_SQL + """
SELECT "user", arg_max(colour, ("offset", "partition")) AS colour,
       arg_max("partition", ("offset", "partition")) AS "partition", max("offset") AS "offset"
FROM kept GROUP BY "user"
"""

COLOR_PREFERENCE_COUNT_SQL = _VOTES_SQL + """
, latest AS (SELECT "user", arg_max(colour, ("offset", "partition")) AS colour FROM kept GROUP BY "user")
SELECT c.colour, CAST(count(l."user") AS BIGINT) AS users
FROM (SELECT DISTINCT colour FROM kept) c LEFT JOIN latest l ON l.colour = c.colour
GROUP BY c.colour
"""

COLOR_PREFERENCE_DAILY_SQL = _VOTES_SQL + """
, dated AS (
  SELECT DISTINCT k.*, CAST(v.timestamp AS DATE) AS day FROM kept k JOIN color_votes v ON v."partition" = k."partition" AND v."offset" = k."offset"),
held AS (
  SELECT d.day, k."user", arg_max(k.colour, (k."offset", k."partition")) AS colour
  FROM (SELECT DISTINCT day FROM dated) d JOIN dated k ON k.day <= d.day GROUP BY ALL),
named AS (SELECT DISTINCT d.day, k.colour FROM dated d JOIN (SELECT colour, min(day) AS day FROM dated GROUP BY colour) k ON k.day <= d.day)
SELECT n.day, n.colour, count(h."user") AS users
FROM named n LEFT JOIN held h ON h.day = n.day AND h.colour = n.colour GROUP BY ALL
"""

COLOR_PREFERENCE_CHANGES_SQL = _VOTES_SQL + """
, o AS (
  SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY "offset", "partition") AS old FROM kept),
e AS (
  SELECT "partition", "offset", 0 AS seq, old AS colour, -1 AS weight FROM o WHERE old IS NOT NULL
  UNION ALL
  SELECT "partition", "offset", 1 AS seq, colour, 1 AS weight FROM o)
SELECT "partition", "offset", seq, colour,
  CAST(sum(weight) OVER (PARTITION BY colour ORDER BY "offset", "partition", seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS users
FROM e
"""

TAP_COLOR_CHANGES_SQL = COLOR_PREFERENCE_CHANGES_SQL
