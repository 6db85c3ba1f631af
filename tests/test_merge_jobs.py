"""Jobs that merge a batch into the stored tables: what must stay stays, what the batch says is taken."""

from __future__ import annotations

from datetime import datetime

from tests.conftest import tables_dir
from tillroll.operators.merge import resolve_facts
from tillroll.plans import cleaning, warehouse_jobs
from tillroll.sources.tables import read_star

TS = datetime(2024, 12, 31, 12)


def by_key(df, key: str) -> dict:
    return {row[key]: row.asDict() for row in df.collect()}


def test_missing_dates_are_added_and_stored_ones_stay(spark):
    folder = tables_dir("sf0.001")
    stored, batch = (by_key(df, "full_date") for df in (read_star(spark, folder).dates, cleaning.run_dim_dates(spark, folder)))
    merged = by_key(warehouse_jobs.run_dates_insert_missing(spark, folder, TS), "full_date")
    assert merged.keys() == stored.keys() | batch.keys()
    assert all(merged[day] == row for day, row in stored.items())
    new = [merged[day] for day in batch.keys() - stored.keys()]
    last = max(row["date_id"] for row in stored.values())
    assert sorted(row["date_id"] for row in new) == list(range(last + 1, last + 1 + len(new)))
    assert all(row["created_at"] == TS and row["day_name"] == batch[row["full_date"]]["day_name"] for row in new)


def test_returning_customers_keep_country_and_first_purchase(spark):
    folder = tables_dir("sf0.001")
    stored, batch = (by_key(df, "customer_id") for df in (read_star(spark, folder).customers, cleaning.run_dim_customers(spark, folder)))
    merged = by_key(warehouse_jobs.run_customers_upsert(spark, folder, TS), "customer_id")
    assert merged.keys() == stored.keys() | batch.keys() and stored.keys() & batch.keys()
    for key, row in merged.items():
        kept = stored.get(key, batch.get(key))
        figures = batch.get(key, stored.get(key))
        assert all(row[c] == kept[c] for c in ("country", "first_purchase_date"))
        assert all(row[c] == figures[c] for c in ("last_purchase_date", "total_orders", "lifetime_value"))
        assert (row["updated_at"] == TS) == (key in batch)


def test_known_products_keep_their_id(spark):
    folder = tables_dir("sf0.001")
    stored, batch = (by_key(df, "stock_code") for df in (read_star(spark, folder).products, cleaning.run_dim_products(spark, folder)))
    merged = by_key(warehouse_jobs.run_products_upsert(spark, folder, TS), "stock_code")
    assert merged.keys() == stored.keys() | batch.keys()
    assert all(merged[code]["product_id"] == row["product_id"] for code, row in stored.items())
    assert len({row["product_id"] for row in merged.values()}) == len(merged)
    assert all(merged[code][c] == row[c] for code, row in batch.items() for c in ("description", "unit_price"))


def test_appended_facts_join_the_stored_ones(spark):
    folder = tables_dir("sf0.001")
    stored, after = (by_key(df, "transaction_id") for df in (read_star(spark, folder).facts, warehouse_jobs.run_facts_append(spark, folder, TS)))
    new = by_key(warehouse_jobs.run_fact_resolve_keys(spark, folder, TS), "transaction_id")
    assert after.keys() == stored.keys() | new.keys() and not stored.keys() & new.keys()
    assert all(after[key] == row for key, row in stored.items())
    assert all(after[key] == row | {"created_at": TS} for key, row in new.items())


def test_lines_stay_in_place_when_customers_are_checked(spark):
    day = datetime(2024, 5, 2, 10)
    rows = [(line, "500", customer, "A", day, 2, 1.5) for line, customer in enumerate([7, None, 8, 9, 7, 9], 1)]
    lines = spark.createDataFrame(rows, "line_id long, invoice_no string, customer_id int, stock_code string, invoice_date timestamp_ntz, quantity int, unit_price double")
    customers = spark.createDataFrame([(7,), (7,), (8,), (None,)], "customer_id long")
    products = spark.createDataFrame([("A", 3)], "stock_code string, product_id long")
    dates = spark.createDataFrame([(day.date(), 4)], "full_date date, date_id long")
    facts = resolve_facts(lines, customers, products, dates, 100)
    assert sorted((r.transaction_id, r.customer_id) for r in facts.collect()) == [(101, 7), (102, 8), (103, 7)]
    # Large tables: Spark would sort both sides of a join that has no hint.
    joined = facts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti, (customer_id" in joined and "rightHint=(strategy=broadcast)" in joined
    assert "Join LeftSemi" not in joined
