"""Enrichment of action logs with user profiles.

Action-log lines (``userName actionType ipAddress``) are joined with profile
lines (``userName gender provience``) of the same user into ``UserActionLog``
records. Every action row pairs with every profile row of exactly the same
user name, so m action rows and n profile rows of a user give m*n records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.paths import log_hour, utc_timestamp
from recordflow.operators.asof import join_as_of
from recordflow.operators.encode import indicator
from recordflow.operators.join import DEFAULT_ROWS_PER_TASK, join_on_key, sampled_hot_keys
from recordflow.operators.parse import ACTION_FIELDS, PROFILE_FIELDS, malformed_lines, parse_fields
from recordflow.operators.route import route
from recordflow.schemas import USER_ACTION_LOG
from recordflow.session import run_dir
from recordflow.sinks.avro import write_avro
from recordflow.sinks.guard import guard_write
from recordflow.sources.avro import read_avro
from recordflow.sources.tables import ACTION_LINES, PROFILE_LINES, load_table, table_path
from recordflow.sources.text import DEFAULT_TAG_RULES, tag_lines

ENRICHED_COLUMNS = USER_ACTION_LOG.names
LINE_COLUMNS = ("path", "offset", "line", "file_mtime")


def parse_actions(action_lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Valid action lines as (path, offset, file_mtime, hour, userName, actionType, ipAddress).

    ``hour`` is the log hour named by the path; an existing ``hour`` column
    (for example one carrying a streaming watermark) is kept as it is.
    """
    keep = [c for c in ("path", "offset", "file_mtime", "hour") if c in action_lines.columns]
    parsed = parse_fields(action_lines, ACTION_FIELDS, on_malformed, keep=keep)
    if "path" in parsed.columns and "hour" not in parsed.columns:
        parsed = parsed.withColumn("hour", log_hour("path"))
    return parsed


def parse_profiles(profile_lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Valid profile lines as (path, offset, file_mtime, userName, gender, provience)."""
    keep = [c for c in ("path", "offset", "file_mtime") if c in profile_lines.columns]
    return parse_fields(profile_lines, PROFILE_FIELDS, on_malformed, keep=keep)


def enrich(
    actions: DataFrame,
    profiles: DataFrame,
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
    hot: Sequence[tuple[object, int]] | None = None,
) -> DataFrame:
    """Pair parsed action rows with parsed profile rows of the same user.

    A user with very many action rows is split over several join tasks (see
    :func:`join_on_key`); ``hot`` lists such users with their row counts when
    the caller knows them. The result is the same multiset of rows.
    """
    salt_by = [c for c in ("path", "offset", "actionType", "ipAddress") if c in actions.columns]
    joined = join_on_key(
        actions.select("userName", "actionType", "ipAddress", *[c for c in ("path", "offset") if c in actions.columns]),
        profiles.select("userName", "gender", "provience"),
        "userName",
        salt_by=salt_by,
        rows_per_task=rows_per_task,
        hot=hot,
    )
    return joined.select(
        "userName", "actionType", "ipAddress", indicator("gender").alias("gender"), "provience"
    )


def hot_users(action_lines: DataFrame, rows_per_task: int | None) -> list[tuple[object, int]]:
    """Users with more valid action lines than one join task should take.

    Found from a 1% sample of the raw lines, parsed leniently; a table with
    fewer rows than ``rows_per_task`` cannot hold one and is not sampled.
    """
    if rows_per_task is None or action_lines.count() < rows_per_task:
        return []
    return sampled_hot_keys(
        action_lines.select("line"), "userName", rows_per_task, prepare=lambda lines: parse_actions(lines, "drop")
    )


def quarantine(action_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Every line the enrichment rejects: (source, path, offset, line, reason)."""
    keep = ["path", "offset"]
    bad_actions = malformed_lines(action_lines, keep=keep).withColumn("source", F.lit("action"))
    bad_profiles = malformed_lines(profile_lines, keep=keep).withColumn("source", F.lit("profile"))
    cols = ["source", "path", "offset", "line", "reason"]
    return bad_actions.select(*cols).unionByName(bad_profiles.select(*cols))


def write_enriched(
    action_lines: DataFrame,
    profile_lines: DataFrame,
    out: str,
    *,
    on_malformed: str = "fail",
    input_paths: Sequence[str] = (),
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
    mode: str = "overwrite",
) -> None:
    """Write ``out/enriched`` (UserActionLog Avro) and, when dropping, ``out/quarantine``.

    ``on_malformed="fail"`` stops at the first invalid line of either input.
    ``"drop"`` leaves invalid lines out and writes them to the quarantine table
    with path, offset and reason.
    """
    guard_write(action_lines, out, input_paths)
    guard_write(profile_lines, out, input_paths)
    if on_malformed == "fail":
        # The join skips one side if the other has no rows, so both are checked first.
        for parsed in (parse_actions(action_lines, "fail"), parse_profiles(profile_lines, "fail")):
            parsed.write.format("noop").mode("overwrite").save()
    enriched = enrich(
        parse_actions(action_lines, on_malformed),
        parse_profiles(profile_lines, on_malformed),
        rows_per_task,
        hot_users(action_lines, rows_per_task),
    )
    write_avro(enriched, f"{out}/enriched", USER_ACTION_LOG, mode=mode, input_paths=input_paths)
    if on_malformed == "drop":
        quarantine(action_lines, profile_lines).write.mode(mode).parquet(f"{out}/quarantine")


def _inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, ACTION_LINES), table_path(data_dir, PROFILE_LINES)]


def enrich_action_logs(spark: SparkSession, data_dir: str, out: str | None = None, on_malformed: str = "drop") -> DataFrame:
    """Enrich the action lines of ``data_dir`` and return the written records.

    Writes ``UserActionLog`` Avro under ``out/enriched`` (replacing earlier
    output) and invalid lines under ``out/quarantine``.
    """
    out = out or run_dir(spark, "enrich_action_logs")
    write_enriched(
        load_table(spark, data_dir, ACTION_LINES),
        load_table(spark, data_dir, PROFILE_LINES),
        out,
        on_malformed=on_malformed,
        input_paths=_inputs(data_dir),
    )
    return read_avro(spark, f"{out}/enriched", USER_ACTION_LOG)


def enrich_as_of(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Parsed action rows with the one profile of their user that was in force in the log hour.

    That is the profile row from the file that landed last by the start of the
    hour, then the one with the greatest path and offset. Later profile
    changes don't alter the result, and repeated profile rows don't multiply
    it. Actions of users without a profile by then are left out.
    """
    joined = join_as_of(
        actions.select("userName", "actionType", "ipAddress", "hour"),
        profiles,
        "userName",
        "hour",
        "file_mtime",
        take=("gender", "provience"),
        newest=("path", "offset"),
    )
    return joined.select("userName", "actionType", "ipAddress", indicator("gender").alias("gender"), "provience")


def enrich_as_of_action_hour(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Enrich action lines with the profile in force at their log hour; writes and returns ``UserActionLog`` Avro."""
    out = out or run_dir(spark, "enrich_as_of_action_hour")
    actions = parse_actions(load_table(spark, data_dir, ACTION_LINES), "drop")
    profiles = parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop")
    write_avro(enrich_as_of(actions, profiles), f"{out}/enriched", USER_ACTION_LOG, input_paths=_inputs(data_dir))
    return read_avro(spark, f"{out}/enriched", USER_ACTION_LOG)


def malformed_line_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the enrichment in drop mode and return the quarantine written next to its records."""
    out = out or run_dir(spark, "malformed_line_quarantine")
    write_enriched(
        load_table(spark, data_dir, ACTION_LINES),
        load_table(spark, data_dir, PROFILE_LINES),
        out,
        on_malformed="drop",
        input_paths=_inputs(data_dir),
    )
    return spark.read.parquet(f"{out}/quarantine")


def quarantine_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines per file and reason; ``lines`` counts a line once even if its file was listed twice."""
    actions, profiles = [
        malformed_lines(load_table(spark, data_dir, table), keep=["path", "offset"]).withColumn("source", F.lit(source))
        for table, source in ((ACTION_LINES, "action"), (PROFILE_LINES, "profile"))
    ]
    per_line = actions.unionByName(profiles).groupBy("source", "path", "reason", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("source", "path", "reason").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("lines"))


def mixed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both line tables as one mixed input of (path, offset, line, file_mtime)."""
    cols = list(LINE_COLUMNS)
    return load_table(spark, data_dir, ACTION_LINES).select(*cols).unionByName(
        load_table(spark, data_dir, PROFILE_LINES).select(*cols)
    )


def tagged_mixed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every line of the mixed input by a substring of its path."""
    return tag_lines(mixed_lines(spark, data_dir)).select("path", "offset", "line", "source")


def enrich_from_mixed_input(spark: SparkSession, data_dir: str, out: str | None = None, on_malformed: str = "drop") -> DataFrame:
    """Enrich a mixed input, telling logs from profiles by their path."""
    out = out or run_dir(spark, "enrich_from_mixed_input")
    log_tag, profile_tag = (tag for _, tag in DEFAULT_TAG_RULES)
    parts = route(tag_lines(mixed_lines(spark, data_dir)), [log_tag, profile_tag])
    write_enriched(parts[log_tag], parts[profile_tag], out, on_malformed=on_malformed, input_paths=_inputs(data_dir))
    return read_avro(spark, f"{out}/enriched", USER_ACTION_LOG)


# Cutoff of the previous run used by the registered incremental job.
DEFAULT_CUTOFF = "2026-03-16 00:00:00"


def incremental_enrich_since(
    spark: SparkSession, data_dir: str, out: str | None = None, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Enrich only action files that landed after ``cutoff`` (UTC) and append them.

    The first run from a cutoff takes all files up to the latest landing time
    and records that time under ``out/cutoffs`` as the next cutoff; without
    new files the cutoff stays. A rerun from the same cutoff ends at the
    recorded time, so files that landed since belong to the next run alone,
    and it replaces its part ``out/enriched/since=<cutoff>``. Returns the rows
    of this part.
    """
    out = out or run_dir(spark, "incremental_enrich_since")
    name = f"since={cutoff.replace(' ', 'T').replace(':', '')}"
    actions = load_table(spark, data_dir, ACTION_LINES).where(F.col("file_mtime") > utc_timestamp(cutoff))
    part = f"{out}/enriched/{name}"
    guard_write(actions, out, _inputs(data_dir))
    recorded = f"{out}/cutoffs/{name}"
    if not _exists(spark, recorded):
        latest = F.coalesce(F.max("file_mtime"), utc_timestamp(cutoff))
        actions.agg(latest.alias("next_cutoff")).withColumn("previous_cutoff", F.lit(cutoff)).write.mode("overwrite").parquet(recorded)
    end = spark.read.parquet(recorded).select(F.unix_micros("next_cutoff")).first()[0]
    actions = actions.where(F.unix_micros("file_mtime") <= end)
    enriched = enrich(parse_actions(actions, "drop"), parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop"))
    write_avro(enriched, part, USER_ACTION_LOG, input_paths=_inputs(data_dir))
    return read_avro(spark, part, USER_ACTION_LOG)


def _exists(spark: SparkSession, folder: str) -> bool:
    """True if a finished write left ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the input tables registered as views under their
# names. They restate what the jobs return and serve as independent checks.


def _tokens_sql(col: str) -> str:
    trimmed = f"regexp_replace({col}, '[ \\t\\n\\x0B\\f\\r]+$', '')"
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({trimmed}, '[ \\t\\n\\x0B\\f\\r]') END"
    )


_HOUR_SQL = (
    "try_strptime(regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})/hr=(\\d{2})', 1) || ' ' || "
    "regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})/hr=(\\d{2})', 2), '%Y-%m-%d %H')"
)

VALID_LINES_SQL = f"""
WITH action_tokens AS (
  SELECT path, "offset", line, file_mtime, {_tokens_sql('line')} AS t FROM action_lines),
profile_tokens AS (
  SELECT path, "offset", line, file_mtime, {_tokens_sql('line')} AS t FROM profile_lines),
actions AS (
  SELECT path, "offset", file_mtime, {_HOUR_SQL} AS hour,
         t[1] AS userName, t[2] AS actionType, t[3] AS ipAddress
  FROM action_tokens WHERE len(t) >= 3 AND t[3] <> ''),
profiles AS (
  SELECT path, "offset", file_mtime, t[1] AS userName, t[2] AS gender, t[3] AS provience
  FROM profile_tokens WHERE len(t) >= 3 AND t[3] <> ''),
enriched AS (
  SELECT a.userName, a.actionType, a.ipAddress, CAST(p.gender = 'man' AS INTEGER) AS gender,
         p.provience, a.hour, a.file_mtime
  FROM actions a JOIN profiles p ON a.userName = p.userName)
"""

ENRICHED_RECORDS_SQL = VALID_LINES_SQL + "SELECT userName, actionType, ipAddress, gender, provience FROM enriched"

ENRICHED_SINCE_CUTOFF_SQL = VALID_LINES_SQL + (
    "SELECT userName, actionType, ipAddress, gender, provience FROM enriched "
    f"WHERE file_mtime > TIMESTAMPTZ '{DEFAULT_CUTOFF}+00'"
)

ENRICHED_AS_OF_HOUR_SQL = VALID_LINES_SQL + """
SELECT a.userName, a.actionType, a.ipAddress, CAST(p.gender = 'man' AS INTEGER) AS gender, p.provience
FROM (SELECT *, row_number() OVER () AS n FROM actions) a
JOIN profiles p ON a.userName = p.userName AND epoch_us(p.file_mtime) <= epoch_us(a.hour)
QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY p.file_mtime DESC, p.path DESC, p."offset" DESC) = 1
"""

REJECTED_LINES_SQL = VALID_LINES_SQL + """
SELECT 'action' AS source, path, "offset", line,
       CASE WHEN len(t) < 3 THEN 'too_few_fields' ELSE 'empty_third_field' END AS reason
FROM action_tokens WHERE len(t) < 3 OR t[3] = ''
UNION ALL
SELECT 'profile' AS source, path, "offset", line,
       CASE WHEN len(t) < 3 THEN 'too_few_fields' ELSE 'empty_third_field' END AS reason
FROM profile_tokens WHERE len(t) < 3 OR t[3] = ''
"""

REJECTED_PER_FILE_SQL = f"""
SELECT source, path, reason, count(*) AS rows, count(DISTINCT "offset") AS lines
FROM ({REJECTED_LINES_SQL}) GROUP BY source, path, reason
"""

TAGGED_LINES_SQL = """
SELECT path, "offset", line,
       CASE WHEN contains(path, 'user-logs-large.txt') THEN 'userLogsLarge'
            WHEN contains(path, 'user_info.txt') THEN 'userinfo' END AS source
FROM (SELECT path, "offset", line FROM action_lines UNION ALL SELECT path, "offset", line FROM profile_lines)
"""
