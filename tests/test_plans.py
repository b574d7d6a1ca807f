"""Physical plans: top-1 before the join, broadcast of the winner, pruned scans, no Python in the hot path."""

from invoicelake import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_most_bought_plan(spark, small_dir):
    text = plan(jobs.most_bought_product(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<productname:string,quantity:int>" in text


def test_totals_use_partial_aggregation(spark, small_dir):
    text = plan(jobs.quantity_by_product(spark, small_dir))
    assert text.count("HashAggregate") >= 2


def test_lookup_filter_reaches_the_scan(spark, small_dir):
    text = plan(jobs.lookup_product(spark, small_dir, "red bolt"))
    assert "PushedFilters: [IsNotNull(productname), EqualTo(productname,red bolt)]" in text


def test_no_python_in_report_plans(spark, small_dir):
    for job in (jobs.rank_products, jobs.price_history, jobs.batch_summary, jobs.top_copurchase_partners,
                jobs.invoice_totals, jobs.parse_invoice_bodies, jobs.late_arrivals):
        text = plan(job(spark, small_dir))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text, job.__name__
