"""Physical plans: the core jobs stay JVM-side, scans are pruned, counts combine map-side."""

import pytest

from helpers import SF_SMALL, duck, spark_rows, sql_rows
from recordflow.plans import enrich, visits
from recordflow.schemas import USER_ACTION_LOG
from recordflow.sources.avro import read_avro
from recordflow.sources.tables import load_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def enriched_frame(spark, data_dir):
    actions = enrich.parse_actions(load_table(spark, data_dir, "action_lines"), "drop")
    profiles = enrich.parse_profiles(load_table(spark, data_dir, "profile_lines"), "drop")
    return enrich.enrich(actions, profiles)


def test_enrichment_has_no_python_and_reads_only_lines(spark):
    text = plan(enriched_frame(spark, SF_SMALL))
    assert not any(node in text for node in PYTHON_NODES)
    assert "ReadSchema: struct<line:string>" in enriched_frame(spark, SF_SMALL)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_visit_counts_combine_before_the_shuffle(spark):
    actions = enrich.parse_actions(load_table(spark, SF_SMALL, "action_lines"), "drop")
    profiles = enrich.parse_profiles(load_table(spark, SF_SMALL, "profile_lines"), "drop")
    text = plan(visits.visits_by(actions, profiles, ("hour",)))
    assert "partial_count" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_province_count_reads_one_field_of_the_records(spark, tmp_path):
    out = str(tmp_path / "e")
    enrich.write_enriched(
        load_table(spark, SF_SMALL, "action_lines"), load_table(spark, SF_SMALL, "profile_lines"), out, on_malformed="drop"
    )
    counts = visits.count_visits_by_province(read_avro(spark, f"{out}/enriched", USER_ACTION_LOG))
    text = plan(counts)
    assert "partial_count" in text
    assert "ReadSchema: struct<provience:string>" in text or "struct<provience:string>" in text


def test_filters_reach_the_scan(spark):
    since = enrich.utc_timestamp("2026-03-16 00:00:00")
    lines = load_table(spark, SF_SMALL, "action_lines")
    lines = lines.where(lines.file_mtime > since)
    assert "PushedFilters: [IsNotNull(file_mtime), GreaterThan(file_mtime" in plan(lines)


@pytest.mark.parametrize("rows_per_task", [500])
def test_enrichment_with_hot_users_split(spark, tmp_path, rows_per_task):
    lines = load_table(spark, SF_SMALL, "action_lines")
    hot = enrich.hot_users(lines, rows_per_task)
    assert hot and hot[0][0] == "guest"
    out = str(tmp_path / "salted")
    enrich.write_enriched(lines, load_table(spark, SF_SMALL, "profile_lines"), out, on_malformed="drop",
                          rows_per_task=rows_per_task)
    got = spark_rows(read_avro(spark, f"{out}/enriched", USER_ACTION_LOG))
    assert got == sql_rows(duck(SF_SMALL), enrich.ENRICHED_RECORDS_SQL)
