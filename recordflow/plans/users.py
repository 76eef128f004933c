"""Per-user, per-address and per-day reports over valid log lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.paths import log_day
from recordflow.operators.aggregate import top_by_count
from recordflow.operators.encode import indicator
from recordflow.operators.graph import linked_groups
from recordflow.operators.join import tasks_for
from recordflow.plans.enrich import VALID_LINES_SQL, parse_actions, parse_profiles
from recordflow.session import checkpoint_root, run_dir
from recordflow.sinks.guard import guard_write
from recordflow.sources.tables import ACTION_LINES, PROFILE_LINES, load_table, table_path

# Accuracy of the approximate daily distinct count (relative standard deviation).
DAILY_USERS_RSD = 0.005
# Placeholder addresses that never link two users.
NON_LINKING_ADDRESSES = ("-", "0.0.0.0")


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_actions(load_table(spark, data_dir, ACTION_LINES), "drop")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop")


def _dealt(lines: DataFrame, parse: Callable[..., DataFrame], *columns: str) -> DataFrame:
    """These columns of all valid lines, dealt out so that tasks stay equally large however well the table is packed.

    Counting several distinct values at once keeps an entry in memory for
    each value and row that a task reads.
    """
    return parse(lines, "drop").select(*columns).repartition(tasks_for(lines.sparkSession, lines.count()), *columns)


def actions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid action lines per action type, profiled users or not."""
    return _actions(spark, data_dir).groupBy("actionType").agg(F.count(F.lit(1)).alias("lines"))


def users_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acting users with no valid profile line; exactly the rows enrichment drops."""
    counts = _actions(spark, data_dir).groupBy("userName").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(_profiles(spark, data_dir).select("userName").distinct(), "userName", "left_anti")


def profiles_without_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled users with no valid action line, with their profile row counts."""
    counts = _profiles(spark, data_dir).groupBy("userName").agg(F.count(F.lit(1)).alias("profiles"))
    return counts.join(_actions(spark, data_dir).select("userName").distinct(), "userName", "left_anti")


def users_with_several_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with two or more valid profile rows, which multiply their enriched records."""
    return (
        _dealt(load_table(spark, data_dir, PROFILE_LINES), parse_profiles, "userName", "provience", "gender")
        .groupBy("userName")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.count_distinct("provience").alias("provinces"),
            F.count_distinct("gender").alias("genders"),
        )
        .where(F.col("profiles") >= 2)
    )


def join_fanout_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined user: action rows, profile rows and the enriched rows they produce."""
    a = _actions(spark, data_dir).groupBy("userName").agg(F.count(F.lit(1)).alias("action_rows"))
    p = _profiles(spark, data_dir).groupBy("userName").agg(F.count(F.lit(1)).alias("profile_rows"))
    return a.join(p, "userName").withColumn("enriched_rows", F.col("action_rows") * F.col("profile_rows"))


def top_users_by_actions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` users with the most valid action lines, ties by name in byte order."""
    counts = _actions(spark, data_dir).groupBy("userName").agg(F.count(F.lit(1)).alias("lines"))
    return top_by_count(counts, "lines", "userName", n).select("rank", "userName", "lines")


def addresses_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct address strings and valid action lines."""
    return _actions(spark, data_dir).groupBy("userName").agg(
        F.count_distinct("ipAddress").alias("addresses"), F.count(F.lit(1)).alias("lines")
    )


def users_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address string: distinct users and valid action lines."""
    return _actions(spark, data_dir).groupBy("ipAddress").agg(
        F.count_distinct("userName").alias("users"), F.count(F.lit(1)).alias("lines")
    )


def gender_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw gender value with the code it receives, its rows and its users."""
    return (
        _profiles(spark, data_dir)
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userName").alias("users"))
        .select("gender", indicator("gender").alias("gender_code"), "rows", "users")
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acting user: lines, distinct actions and addresses, first and last log hour."""
    actions = _dealt(load_table(spark, data_dir, ACTION_LINES), parse_actions, "userName", "actionType", "ipAddress", "hour")
    return actions.groupBy("userName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("actionType").alias("actions"),
        F.count_distinct("ipAddress").alias("addresses"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day (from the file path): distinct users and valid action lines."""
    return (
        _actions(spark, data_dir)
        .withColumn("day", log_day("path"))
        .groupBy("day")
        .agg(F.count_distinct("userName").alias("users"), F.count(F.lit(1)).alias("lines"))
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per day: no per-day distinct shuffle."""
    return (
        _actions(spark, data_dir)
        .withColumn("day", log_day("path"))
        .groupBy("day")
        .agg(F.approx_count_distinct("userName", DAILY_USERS_RSD).cast("double").alias("users_est"))
    )


def retention(active: DataFrame, user_col: str, day_col: str) -> DataFrame:
    """(first_day, days_since, users, cohort_users) of distinct users and the days on which they were active.

    The days of a user are merged into bitmaps of 64 days while rows are read,
    so a user who is active all the time costs a few numbers per task. Users
    with equal bitmaps are counted together before their days are unfolded.
    """
    day = F.unix_date(day_col)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)))
    words = active.where(F.col(day_col).isNotNull()).groupBy(user_col, F.floor(day / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    bitmaps = words.groupBy(user_col).agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("bitmap"))
    alike = bitmaps.groupBy("bitmap").agg(F.count(F.lit(1)).alias("users"))
    set_bits = lambda part: F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(part["bits"], i) == 1)
    days = F.flatten(F.transform("bitmap", lambda part: F.transform(set_bits(part), lambda i: part["word"] * 64 + i)))
    unfolded = alike.select("users", days.alias("days")).select("users", F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counted = unfolded.groupBy("first", (F.col("day") - F.col("first")).alias("days_since")).agg(F.sum("users").alias("users"))
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("users"))).over(Window.partitionBy("first"))
    return counted.select(F.date_from_unix_date("first").alias("first_day"), "days_since", "users", cohort.alias("cohort_users"))


def user_retention_by_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back: per first active day and days since then, the users active again."""
    return retention(_actions(spark, data_dir).select("userName", log_day("path").alias("day")), "userName", "day")


def shared_address_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users linked, directly or through others, by a shared IP address."""
    # The distinct (user, address) pairs are all the job needs from the lines;
    # they are computed once and kept in the checkpoint folder.
    checkpoint_root(spark)
    pairs = _actions(spark, data_dir).select("userName", "ipAddress").distinct().checkpoint()
    links = pairs.where(~F.col("ipAddress").isin(*NON_LINKING_ADDRESSES))
    groups = linked_groups(pairs.select("userName"), links, "userName", "ipAddress").checkpoint()
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group").select("userName", "group", "group_size")


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user: the valid row with the latest file_mtime, then path, then offset.

    A ``max`` over a struct is an ordinary aggregate, computed map-side first,
    so a user with very many lines never gathers them into one task.
    """
    winner = F.max(F.struct("file_mtime", "path", "offset", "gender", "provience")).alias("w")
    return profiles.groupBy("userName").agg(winner).select(
        "userName",
        F.col("w.gender").alias("gender"),
        indicator(F.col("w.gender")).alias("gender_code"),
        F.col("w.provience").alias("provience"),
        F.col("w.file_mtime").alias("file_mtime"),
        F.col("w.path").alias("path"),
        F.col("w.offset").alias("offset"),
    )


def upsert_profiles(spark: SparkSession, new_profiles: DataFrame, table: str, input_paths=()) -> DataFrame:
    """Merge parsed profile rows into the stored snapshot under ``table``.

    Each merge writes a new numbered version (``table/version=N``) from the
    latest version plus the new rows, keeping per user the row that wins by
    (file_mtime, path, offset). When no new row wins, no version is written:
    merging the same files again changes nothing. Returns the current version.
    """
    guard_write(new_profiles, table, input_paths)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                versions.append(int(name.split("=", 1)[1]))
    cols = ["userName", "gender", "provience", "file_mtime", "path", "offset"]
    merged = new_profiles.select(*cols)
    previous = None
    if versions:
        previous = spark.read.parquet(f"{table}/version={max(versions)}")
        merged = previous.select(*cols).unionByName(merged)
    snapshot = latest_profiles(merged)
    if previous is not None and snapshot.exceptAll(previous.select(*snapshot.columns)).limit(1).count() == 0:
        # Nothing new won: the stored snapshot already holds this content.
        return previous
    target = f"{table}/version={max(versions, default=0) + 1}"
    snapshot.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def profile_snapshot_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the profile files into a stored one-row-per-user snapshot and return it."""
    table = table or f"{run_dir(spark, 'profile_snapshot_upsert')}/profiles"
    snapshot = upsert_profiles(spark, _profiles(spark, data_dir), table, [table_path(data_dir, PROFILE_LINES)])
    return snapshot.select("userName", "gender", "gender_code", "provience", "file_mtime")


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the input tables registered as views under their names.

ACTIONS_BY_TYPE_SQL = VALID_LINES_SQL + "SELECT actionType, count(*) AS lines FROM actions GROUP BY actionType"

USERS_WITHOUT_PROFILE_SQL = VALID_LINES_SQL + """
SELECT userName, count(*) AS lines FROM actions a
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.userName = a.userName) GROUP BY userName
"""

PROFILES_WITHOUT_ACTIONS_SQL = VALID_LINES_SQL + """
SELECT userName, count(*) AS profiles FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM actions a WHERE a.userName = p.userName) GROUP BY userName
"""

USERS_WITH_SEVERAL_PROFILES_SQL = VALID_LINES_SQL + """
SELECT userName, count(*) AS profiles, count(DISTINCT provience) AS provinces, count(DISTINCT gender) AS genders
FROM profiles GROUP BY userName HAVING count(*) >= 2
"""

JOIN_FANOUT_BY_USER_SQL = VALID_LINES_SQL + """
SELECT userName, a.n AS action_rows, p.n AS profile_rows, a.n * p.n AS enriched_rows
FROM (SELECT userName, count(*) AS n FROM actions GROUP BY userName) a
JOIN (SELECT userName, count(*) AS n FROM profiles GROUP BY userName) p USING (userName)
"""

TOP_USERS_BY_ACTIONS_SQL = VALID_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, userName) AS INTEGER) AS rank, userName, lines
FROM (SELECT userName, count(*) AS lines FROM actions GROUP BY userName)
QUALIFY rank <= 20
"""

ADDRESSES_PER_USER_SQL = VALID_LINES_SQL + """
SELECT userName, count(DISTINCT ipAddress) AS addresses, count(*) AS lines FROM actions GROUP BY userName
"""

USERS_PER_ADDRESS_SQL = VALID_LINES_SQL + """
SELECT ipAddress, count(DISTINCT userName) AS users, count(*) AS lines FROM actions GROUP BY ipAddress
"""

GENDER_VALUE_AUDIT_SQL = VALID_LINES_SQL + """
SELECT gender, CAST(gender = 'man' AS INTEGER) AS gender_code, count(*) AS "rows", count(DISTINCT userName) AS users
FROM profiles GROUP BY gender
"""

USER_ACTIVITY_SUMMARY_SQL = VALID_LINES_SQL + """
SELECT userName, count(*) AS lines, count(DISTINCT actionType) AS actions, count(DISTINCT ipAddress) AS addresses,
       min(hour) AS first_hour, max(hour) AS last_hour
FROM actions GROUP BY userName
"""

DAILY_ACTIVE_USERS_SQL = VALID_LINES_SQL + """
SELECT CAST(regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS day,
       count(DISTINCT userName) AS users, count(*) AS lines
FROM actions GROUP BY day
"""

USER_RETENTION_SQL = VALID_LINES_SQL + """,
active AS (
  SELECT DISTINCT userName, CAST(regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS day FROM actions),
firsts AS (SELECT userName, min(day) AS first_day FROM active GROUP BY userName)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, count(*) AS users,
       (SELECT count(*) FROM firsts f WHERE f.first_day = firsts.first_day) AS cohort_users
FROM active JOIN firsts USING (userName) GROUP BY first_day, days_since
"""

LATEST_PROFILE_PER_USER_SQL = VALID_LINES_SQL + """
SELECT userName, gender, CAST(gender = 'man' AS INTEGER) AS gender_code, provience, file_mtime
FROM profiles
QUALIFY row_number() OVER (PARTITION BY userName ORDER BY file_mtime DESC, path DESC, "offset" DESC) = 1
"""
