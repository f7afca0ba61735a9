import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from warehouse_examples import SOURCES, brute_force_wide, make_sources, multiset
from genomeframe.operators.joins import (heavy_keys, left_join_suffixed, sample_wide_table,
                                         wide_column_origins)


def test_wide_table_columns_follow_the_layout(spark):
    wide = sample_wide_table(make_sources(spark))
    assert wide.columns == ["sample_accession", "status_x", "total_length", "status_y",
                            "completeness", "status", "run_accession", "run_accession_sylph",
                            "Species"]


def test_wide_table_equals_nested_loop_join(spark):
    wide = sample_wide_table(make_sources(spark))
    assert multiset(wide.collect()) == multiset(brute_force_wide())


def made_up_tables(rows_by_table, filler=40):
    """Tables with the given number of rows for each key, and ordinary keys besides."""
    tables = {}
    for name, (schema, _) in SOURCES.items():
        width = schema.count(",")
        value = 7 if name == "assembly_stats" else 0.5 if name == "checkm2" else "v"
        rows = [(key, value, *[f"{name}{i // 2}"] * (width - 1))
                for key, count in rows_by_table.get(name, {}).items() for i in range(count)]
        tables[name] = (schema, rows + [(f"F{i}", value, *["f"] * (width - 1))
                                        for i in range(filler)])
    return tables


@pytest.mark.parametrize("rows", [
    {"assembly": {"K": 900}, "run": {"K": 2}},
    {"assembly": {"K": 2}, "sylph": {"K": 900}},
    {name: {None: 5} for name in SOURCES},
    {"assembly": {"K": 700, None: 3}, "assembly_stats": {None: 9}, "sylph": {None: 30, "Z": 50}},
], ids=["left", "right", "product", "unmatched"])
def test_heavy_keys_are_complete_and_spread(spark, rows):
    tables = made_up_tables(rows)
    sources = make_sources(spark, tables)
    assert heavy_keys([sources[n] for n in SOURCES]).count() >= 1
    wide = sample_wide_table(sources)
    assert multiset(wide.collect()) == multiset(brute_force_wide(tables))
    by_task = [r["count"] for r in wide.groupBy(F.spark_partition_id()).count().collect()]
    assert max(by_task) < 0.6 * sum(by_task)


def test_negative_zeros_of_a_heavy_key_stay(spark):
    left = spark.createDataFrame([("K", 1)], "sample_accession string, a int")
    right = spark.createDataFrame([("K", zero) for zero in (0.0, -0.0, -0.0) for _ in range(300)],
                                  "sample_accession string, b double")
    got = left_join_suffixed(left, right).groupBy(F.col("b").cast("string")).count().collect()
    assert heavy_keys([left, right]).count() == 1
    assert {tuple(row) for row in got} == {("0.0", 300), ("-0.0", 600)}


def test_left_join_suffixes_both_sides_and_keeps_unmatched(spark):
    sources = make_sources(spark)
    joined = left_join_suffixed(sources["assembly"], sources["checkm2"])
    assert joined.columns == ["sample_accession", "status_x", "completeness", "status_y"]
    rows = joined.collect()
    assert len(rows) == 6
    assert sum(1 for r in rows if r.completeness is None) == 3


def test_clash_is_found_ignoring_case(spark):
    left = spark.createDataFrame([("a", "x")], "sample_accession string, Species string")
    right = spark.createDataFrame([("a", "y")], "sample_accession string, species string")
    joined = left_join_suffixed(left, right)
    assert joined.columns == ["sample_accession", "Species_x", "species_y"]


def test_suffix_that_still_clashes_raises(spark):
    left = spark.createDataFrame([("a", "x", "z")], "sample_accession string, c string, c_y string")
    right = spark.createDataFrame([("a", "y")], "sample_accession string, c string")
    with pytest.raises(ValueError):
        left_join_suffixed(left, right)


def test_column_origins(spark):
    origins = wide_column_origins(make_sources(spark))
    assert origins["status_y"] == ("assembly_stats", "status")
    assert origins["status"] == ("checkm2", "status")
    assert origins["run_accession_sylph"] == ("sylph", "run_accession")


def test_plan_has_no_cartesian_product_and_one_exchange_per_table(spark):
    wide = sample_wide_table(make_sources(spark, made_up_tables({})))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 5


def test_key_match_is_exact(spark):
    left = spark.createDataFrame([("SAMN1",), ("samn1",), ("SAMN1 ",)], "sample_accession string")
    right = spark.createDataFrame([("SAMN1", 1)], "sample_accession string, v int")
    rows = left_join_suffixed(left, right).where(F.col("v").isNotNull()).collect()
    assert [r.sample_accession for r in rows] == ["SAMN1"]


def test_sizing_grows_with_input():
    from genomeframe.session import sizing_conf
    small, large = sizing_conf(10 << 20), sizing_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(large["spark.sql.shuffle.partitions"]) == 409600


def test_group_of_copies_is_split_and_expanded(spark):
    left = spark.createDataFrame([("K", 1), ("K", 2), (None, 3), ("J", 4)],
                                 "sample_accession string, a int")
    rows = [("K", "same")] * 1000 + [("K", "other"), (None, "n"), (None, "n"), ("Z", "z")]
    right = spark.createDataFrame(rows, "sample_accession string, b string")
    joined = left_join_suffixed(left, right)
    expected = [(lk, a, b) for lk, a in [("K", 1), ("K", 2), (None, 3), ("J", 4)]
                for b in ([rb for rk, rb in rows if rk == lk] or [None])]
    assert multiset(joined.collect()) == multiset(expected)
    by_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert max(by_task) < 0.6 * sum(by_task)


def test_join_agrees_with_nested_loops(spark):
    keys = st.sampled_from(["K", "k", "K ", "", None, "J"])
    left_rows = st.lists(st.tuples(keys, st.integers(0, 3)), min_size=1, max_size=6)
    right_rows = st.lists(st.tuples(keys, st.sampled_from(["x", "y", None])), max_size=12)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(left_rows, right_rows)
    def agree(lefts, rights):
        left = spark.createDataFrame(lefts, "sample_accession string, a int")
        right = spark.createDataFrame(rights, "sample_accession string, b string")
        expected = [(lk, a, b) for lk, a in lefts
                    for b in ([rb for rk, rb in rights if rk == lk] or [None])]
        assert multiset(left_join_suffixed(left, right).collect()) == multiset(expected)

    agree()


def test_join_of_an_empty_left_table(spark):
    left = spark.createDataFrame([], "sample_accession string, a int")
    right = spark.createDataFrame([("K", "x")], "sample_accession string, b string")
    assert left_join_suffixed(left, right).collect() == []


def test_heavy_keys_are_counted_by_all_tasks(spark):
    frames = [spark.range(0, 300, 1, 3).select((F.col("id") % 7).cast("string").alias("sample_accession"))] * 2
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tracker = spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.sparkContext.setJobGroup("heavy keys", "counting keys")
    try:
        heavy_keys(frames)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    while tracker.getActiveJobsIds():
        time.sleep(0.1)
    storing = tracker.getJobInfo(max(tracker.getJobIdsForGroup("heavy keys")))
    assert partitions in [tracker.getStageInfo(stage).numTasks for stage in storing.stageIds]
