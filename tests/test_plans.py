"""Physical plan shape: pushed filters, pruned columns, no Python in the
batch plans, one shuffle per silver model, partial aggregation before
shuffles."""

from cardlake.plans import jobs, reports


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_pushes_type_filter_and_prunes_columns(spark, sf001):
    text = plan(jobs.stg_order_created(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,OrderCreated)]" in text
    assert ("ReadSchema: struct<event_id:string,source:string,event_type:string,payload:string,"
            "inserted_at:timestamp,ingested_at:timestamp>") in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("Exchange (") == 1 and "hashpartitioning(event_id" in text


def test_reports_stay_in_the_jvm(spark, sf001):
    for name in ("top_skus_by_revenue", "demand_by_player", "customer_revenue", "quality_report",
                 "canonicalize_messages", "load_raw", "window_alarms"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text, name


def test_orders_are_aggregated_before_the_dimension_join(spark, sf001):
    m = jobs.models(spark, sf001)
    df = reports.demand_by_attribute(m.fct_orders, m.dim_card, "team_name")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join LeftOuter")
    assert join_at > 0 and "Aggregate [sku" in optimized[join_at:]


def test_top_k_does_not_sort_globally(spark, sf001):
    text = plan(jobs.top_skus_by_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_ingestion_is_one_narrow_stage(spark, sf001):
    for name in ("canonicalize_messages", "bronze_partition_path", "load_raw"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "Exchange" not in text, name


def test_silver_prunes_type_partitions_of_a_written_raw_table(spark, sf0001, scratch_dir):
    from cardlake.plans import raw_load, silver
    from cardlake.sources.tables import read_table
    loaded = raw_load.load_lines_to_raw(read_table(spark, sf0001, "bronze_lines"), f"{scratch_dir}/raw")
    text = plan(silver.stg_order_created(loaded.table))
    assert "PartitionFilters: [isnotnull(type" in text and "(type#" in text and "= OrderCreated)" in text


def test_keyed_windows_run_over_reduced_rows(spark, sf001):
    import re
    m = jobs.models(spark, sf001)
    repeat = plan(reports.customer_repeat_rate(m.fct_orders))
    assert "Join" not in repeat
    optimized = reports.sku_inventory_position(m.stg_order_created, m.fct_batch_performance) \
        ._jdf.queryExecution().optimizedPlan().toString()
    window_at = optimized.find("Window [")
    assert 0 <= window_at < optimized.find("Aggregate [sku")
    history = plan(jobs.dim_card_history(spark, sf001))
    assert re.search(r"hashpartitioning\(sku#\d+, __day#\d+", history)
