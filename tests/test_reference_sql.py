"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from invoicelake import jobs
from invoicelake.functions import json_codec
from invoicelake.operators import aggregates, catalogue, lines, prices, ranking
from invoicelake.plans import ingest, most_bought
from tests.helpers import duck, rows, same_rows

STORE_CASES = [
    (jobs.record_typed_invoices, lines.RECORD_TYPED_INVOICES_SQL),
    (jobs.append_invoice_items, lines.APPEND_INVOICE_ITEMS_SQL),
    (jobs.init_invoice_stores, lines.INIT_INVOICE_STORES_SQL),
    (jobs.withdraw_deliveries, lines.WITHDRAWN_DELIVERIES_SQL),
    (jobs.record_both_feeds, ingest.BOTH_FEEDS_STATE_SQL),
    (jobs.resume_lasting_stores, ingest.RESUMED_MOST_BOUGHT_SQL),
    (jobs.stream_product_totals, aggregates.QUANTITY_BY_PRODUCT_SQL),
    (jobs.stream_latest_prices, prices.LATEST_PRICES_SQL),
    (jobs.stream_most_bought, most_bought.MOST_BOUGHT_PRODUCT_SQL),
    (jobs.stream_typed_ingest, lines.RECORD_TYPED_INVOICES_SQL),
    (jobs.stream_rejects, json_codec.VALIDATE_INVOICE_BODIES_SQL),
]


@pytest.mark.parametrize("job,sql", STORE_CASES, ids=[j.__name__ for j, _ in STORE_CASES])
def test_store_query_matches_sql(spark, small_dir, job, sql):
    df = job(spark, small_dir)
    cols, expected = duck(small_dir, sql)
    assert df.columns == cols
    assert same_rows(rows(df), expected)


@pytest.mark.parametrize("job,sql", [(jobs.rank_products, ranking.RANK_PRODUCTS_SQL),
                                     (jobs.top_k_products, ranking.TOP_K_PRODUCTS_SQL)])
def test_ordered_query_matches_sql_in_order(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    cols, expected = duck(odd_dir, sql)
    assert df.columns == cols
    assert same_rows(rows(df), expected, ordered=True)
