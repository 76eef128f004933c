"""Single building blocks of the jobs, each run on its own over whole tables.

Each function applies one operator (a tokenizer, a decoder, a sink, a scan
with a reader schema, ...) to the input tables and returns its result, so a
block can be checked in isolation on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import checksum, decode_text, split_whitespace
from recordflow.operators.aggregate import count_by
from recordflow.operators.conform import conform
from recordflow.operators.encode import indicator
from recordflow.operators.join import join_on_key
from recordflow.operators.parse import ACTION_FIELDS, parse_fields
from recordflow.operators.route import route
from recordflow.operators.tokens import tokens_of_bytes, word_counts
from recordflow.operators.union import union_all
from recordflow.plans.archives import read_archives, stored_records, write_word_counts
from recordflow.plans.enrich import VALID_LINES_SQL, _inputs, enrich, mixed_lines, parse_actions, parse_profiles
from recordflow.plans.visits import visits_by
from recordflow.schemas import SMALL_FILE, USER_ACTION_LOG, WORD_COUNT, RecordSchema, load_schema
from recordflow.session import run_dir
from recordflow.sinks.avro import write_avro
from recordflow.sinks.text import write_key_values
from recordflow.sources.avro import read_avro
from recordflow.sources.tables import ACTION_LINES, PACKED_FILES, PROFILE_LINES, SMALL_FILES, load_table, table_path
from recordflow.sources.text import tag_lines

# Reader schema that keeps two fields of UserActionLog, in another order.
PROVINCE_AND_USER = RecordSchema(
    '{"type": "record", "name": "UserActionLog", "namespace": "recordflow.records", "fields": ['
    '{"name": "provience", "type": "string"}, {"name": "userName", "type": "string"}]}'
)


def whitespace_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every action line with its position (from 0)."""
    lines = load_table(spark, data_dir, ACTION_LINES)
    return lines.select("path", "offset", F.posexplode(split_whitespace("line")).alias("pos", "token"))


def parse_action_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid action lines projected to their three fields."""
    return parse_fields(load_table(spark, data_dir, ACTION_LINES), ACTION_FIELDS, "drop", keep=["path", "offset"])


def encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender code of every valid profile row."""
    profiles = parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop")
    return profiles.select("userName", "gender", indicator("gender").alias("gender_code"))


def route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows taken back out of the mixed, path-tagged input."""
    parts = route(tag_lines(mixed_lines(spark, data_dir)), ["userinfo"])
    return parts["userinfo"].select("path", "offset", "line")


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both line tables as one input; repeated rows stay."""
    cols = ["path", "offset", "line"]
    return union_all([load_table(spark, data_dir, t).select(*cols) for t in (ACTION_LINES, PROFILE_LINES)])


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows conformed to the UserActionLog record (names, order, types, no nulls)."""
    actions = parse_actions(load_table(spark, data_dir, ACTION_LINES), "drop")
    profiles = parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop")
    return conform(enrich(actions, profiles).select("provience", "gender", "ipAddress", "actionType", "userName"),
                   USER_ACTION_LOG)


def _write_enriched(spark: SparkSession, data_dir: str, out: str) -> str:
    actions = parse_actions(load_table(spark, data_dir, ACTION_LINES), "drop")
    profiles = parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop")
    write_avro(enrich(actions, profiles), f"{out}/enriched", USER_ACTION_LOG, input_paths=_inputs(data_dir))
    return f"{out}/enriched"


def avro_scan_reader_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records read back with a reader schema of two fields in another order."""
    path = _write_enriched(spark, data_dir, run_dir(spark, "avro_scan_reader_schema"))
    return read_avro(spark, path, PROVINCE_AND_USER)


def project_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province field alone of stored enriched records; the scan reads only that field."""
    path = _write_enriched(spark, data_dir, run_dir(spark, "project_field"))
    return read_avro(spark, path, USER_ACTION_LOG).select("provience")


def avro_scan_embedded_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records written from the stored records and read with their header schema."""
    out = run_dir(spark, "avro_scan_embedded_schema")
    records = stored_records(spark, data_dir).select(F.col("file_name").alias("fileName"), "context")
    write_avro(records, f"{out}/archives", SMALL_FILE, input_paths=[table_path(data_dir, PACKED_FILES)])
    return read_archives(spark, f"{out}/archives").select("fileName", checksum("context").alias("md5"))


def avro_sink_schema_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written with a schema loaded from an .avsc file kept beside the output."""
    out = run_dir(spark, "avro_sink_schema_file")
    spark.createDataFrame([(WORD_COUNT.json,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/schema")
    schema = load_schema(spark, f"{out}/schema")
    write_word_counts(word_counts(stored_records(spark, data_dir), "context"), f"{out}/word_count", schema,
                      [table_path(data_dir, PACKED_FILES)])
    return read_avro(spark, f"{out}/word_count", schema)


def key_value_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province visit counts as raw text lines, read back as written."""
    out = run_dir(spark, "key_value_sink")
    actions = parse_actions(load_table(spark, data_dir, ACTION_LINES), "drop")
    profiles = parse_profiles(load_table(spark, data_dir, PROFILE_LINES), "drop")
    write_key_values(visits_by(actions, profiles), f"{out}/visits", "provience", "visits", input_paths=_inputs(data_dir))
    return spark.read.text(f"{out}/visits")


def overwrite_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two writes to one path, listed-file counts then archive counts: only the second remains."""
    out = f"{run_dir(spark, 'overwrite_output')}/word_count"
    listed = load_table(spark, data_dir, SMALL_FILES).where(F.col("content").isNotNull())
    write_word_counts(word_counts(listed, "content"), out, input_paths=[table_path(data_dir, SMALL_FILES)])
    write_word_counts(word_counts(stored_records(spark, data_dir), "context"), out,
                      input_paths=[table_path(data_dir, PACKED_FILES)])
    return read_avro(spark, out, WORD_COUNT)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every stored record, UTF-8 with replacement of ill-formed bytes."""
    return stored_records(spark, data_dir).select("archive", "record_no", decode_text("context").alias("text"))


def content_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of every stored record's raw bytes."""
    return stored_records(spark, data_dir).select("archive", "record_no", checksum("context").alias("md5"))


def explode_record_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of every stored record."""
    return stored_records(spark, data_dir).select("archive", "record_no", F.explode(tokens_of_bytes("context")).alias("word"))


def join_events_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events joined to orders of the same customer: many to many on one key."""
    events = load_table(spark, data_dir, "events").select("event_id", F.col("user_id").alias("customer"))
    orders = load_table(spark, data_dir, "orders").select("o_orderkey", F.col("o_custkey").alias("customer"))
    return join_on_key(events, orders, "customer", salt_by=["event_id"]).select("event_id", "o_orderkey", "customer")


def count_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event type."""
    return count_by(load_table(spark, data_dir, "events"), "event_type", "events")


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the input tables registered as views under their names.

ACTION_TOKENS_SQL = VALID_LINES_SQL + """
SELECT path, "offset", CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
FROM (SELECT path, "offset", t, generate_subscripts(t, 1) AS i FROM action_tokens)
"""

ACTION_FIELDS_SQL = VALID_LINES_SQL + 'SELECT path, "offset", userName, actionType, ipAddress FROM actions'

GENDER_CODES_SQL = VALID_LINES_SQL + "SELECT userName, gender, CAST(gender = 'man' AS INTEGER) AS gender_code FROM profiles"

PROFILE_ROWS_SQL = """
SELECT path, "offset", line
FROM (SELECT path, "offset", line FROM action_lines UNION ALL SELECT path, "offset", line FROM profile_lines)
WHERE NOT contains(path, 'user-logs-large.txt') AND contains(path, 'user_info.txt')
"""

ALL_LINES_SQL = 'SELECT path, "offset", line FROM action_lines UNION ALL SELECT path, "offset", line FROM profile_lines'

CONFORMED_RECORDS_SQL = VALID_LINES_SQL + "SELECT userName, actionType, ipAddress, gender, provience FROM enriched"

PROVINCE_AND_USER_SQL = VALID_LINES_SQL + "SELECT provience, userName FROM enriched"

PROVINCE_ONLY_SQL = VALID_LINES_SQL + "SELECT provience FROM enriched"

STORED_NAMES_AND_MD5_SQL = "SELECT file_name AS fileName, md5(context) AS md5 FROM packed_files"

VISIT_LINES_SQL = VALID_LINES_SQL + """
SELECT provience || chr(9) || count(*) AS value FROM enriched GROUP BY provience
"""

RECORD_MD5_SQL = "SELECT archive, record_no, md5(context) AS md5 FROM packed_files"

EVENTS_TO_ORDERS_SQL = """
SELECT e.event_id, o.o_orderkey, e.user_id AS customer FROM events e JOIN orders o ON e.user_id = o.o_custkey
"""

EVENTS_BY_TYPE_SQL = "SELECT event_type, count(*) AS events FROM events GROUP BY event_type"
