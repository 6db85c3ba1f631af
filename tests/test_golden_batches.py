"""Hand-made batches with known results: cleaning, dimensions, reports and reloads.

All rows here are made up for the test.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning as C
from tillroll.operators import reports as R
from tillroll.operators.dimensions import build_customers, build_dates, build_products
from tillroll.plans.loading import load_batch, planned_star
from tillroll.plans.warehouse import Warehouse, empty_star
from tillroll.schemas import RAW_LINES_SCHEMA

LOAD_TS = datetime(2022, 1, 1, 12, 0)

# Made-up export lines: (invoice, stock code, description, quantity, date, price, customer, country).
BATCH_1 = [
    ("1001", "A1", " red mug ", 6, "12/1/2020 8:26", 2.50, "1", "United Kingdom"),
    ("1001", "A1", " red mug ", 6, "12/1/2020 8:26", 2.5, "1", "United Kingdom"),
    ("1001", "A1", "red mug", 6, "12/1/2020 8:26", 2.50, "1", "United Kingdom"),
    ("1001", "B2", 'lamp, 7" tall', 10, "12/1/2020 8:26", 47.00, "1", "United Kingdom"),
    ("1002", "A1", "red mug", 1, "12/2/2020 9:00", 2.50, "", "France"),
    ("1003", "A1", "", 1, "12/2/2020 9:05", 2.50, "2", "France"),
    ("1003", "C3", "NA", 1, "12/2/2020 9:05", 0.20, "2", "France"),
    ("C1004", "A1", "red mug", 1, "12/3/2020 10:00", 2.50, "2", "France"),
    ("1005", "A1", "red mug", 0, "12/3/2020 10:00", 2.50, "2", "France"),
    ("1005", "A1", "red mug", -2, "12/3/2020 10:00", 2.50, "2", "France"),
    ("1005", "B2", "lamp", 1, "12/3/2020 10:00", 0.00, "2", "France"),
    ("1005", "C3", "pin", 10001, "12/3/2020 10:00", 0.20, "2", "France"),
    ("1006", "C3", "pin", 10000, "1/3/2021 11:00", 0.20, "2", " France"),
    ("1007", "B2", "lamp v2", 100, "12/1/2021 12:00", 50.00, "3", "Germany"),
    ("c1008", "B2", "lamp v2", 100, "12/31/2021 9:30", 50.00, "4", "Spain"),
    ("1009", "D4", "pad", 10, "12/4/2021 0:00", 0.001, "4", "Portugal"),
]

BATCH_2 = [
    ("2001", "A1", "blue mug", 2, "11/30/2020 10:00", 3.00, "1", "Ireland"),
    ("2002", "E5", "tray", 4, "12/1/2020 15:00", 1.25, "5", "Italy"),
]


def lines(spark, rows, first_id=1, file_name="exports/batch.csv"):
    data = [(first_id + i, file_name, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_LINES_SCHEMA)


@pytest.fixture(scope="module")
def batch1(spark):
    return lines(spark, BATCH_1)


@pytest.fixture(scope="module")
def categories(spark):
    cats = spark.createDataFrame([(1, "Kitchen"), (2, "Lighting")], "category_id bigint, category_name string")
    pairs = spark.createDataFrame([("A1", 1), ("C3", 1), ("B2", 2), ("B2", 2)], "stock_code string, category_id bigint")
    return cats, pairs


@pytest.fixture(scope="module")
def star1(spark, batch1, categories):
    cats, pairs = categories
    return planned_star(batch1, empty_star(spark, cats, pairs), LOAD_TS)


def test_funnel_counts(batch1):
    rows = C.cleaning_funnel(batch1).orderBy("stage").collect()
    assert [r.rows_after for r in rows] == [16, 15, 14, 12, 11, 8, 7]
    assert sum(r.rows_removed for r in rows) == 16 - 7


def test_clean_lines_are_the_survivors(batch1):
    clean = C.clean(batch1)
    assert sorted(r.line_id for r in clean.collect()) == [1, 3, 4, 13, 14, 15, 16]
    rejected = {r.line_id: r.rule for r in C.rejected_lines(batch1).collect()}
    assert rejected == {
        2: "duplicate",
        5: "missing_customer",
        6: "missing_description",
        7: "missing_description",
        8: "cancelled",
        9: "not_positive",
        10: "not_positive",
        11: "not_positive",
        12: "over_quantity_cap",
    }


def test_customers_by_file_order_and_unrounded_value(batch1):
    got = {r.customer_id: r for r in build_customers(C.clean(batch1)).collect()}
    assert got[1].country == "United Kingdom" and got[1].lifetime_value == Decimal("500.00")
    assert got[2].country == "France" and got[2].lifetime_value == Decimal("2000.00")
    assert got[4].country == "Spain"
    assert got[4].first_purchase_date == date(2021, 12, 4) and got[4].last_purchase_date == date(2021, 12, 31)
    assert got[4].total_orders == 2 and got[4].lifetime_value == Decimal("5000.01")


def test_products_first_description_and_mean_price(batch1):
    got = [(r.product_id, r.stock_code, r.description, r.unit_price) for r in build_products(C.clean(batch1)).orderBy("product_id").collect()]
    assert got == [
        (1, "A1", "RED MUG", Decimal("2.50")),
        (2, "B2", 'LAMP, 7" TALL', Decimal("49.00")),
        (3, "C3", "PIN", Decimal("0.20")),
        (4, "D4", "PAD", Decimal("0.00")),
    ]


def test_dates_numbered_by_first_line(batch1):
    got = build_dates(C.clean(batch1)).orderBy("date_id").collect()
    assert [r.full_date for r in got] == [date(2020, 12, 1), date(2021, 1, 3), date(2021, 12, 1), date(2021, 12, 31), date(2021, 12, 4)]
    sunday = got[1]
    assert (sunday.day_of_week, sunday.week, sunday.year, sunday.day_name, sunday.is_weekend) == (6, 53, 2021, "Sunday", True)


def test_facts_and_reports(star1):
    facts = star1.facts
    assert facts.count() == 7
    assert facts.agg(F.sum("total_amount")).first()[0] == Decimal("12500.00")
    monthly = {(r.year, r.month): r for r in R.monthly_metrics(facts, star1.dates).collect()}
    dec = monthly[(2020, 12)]
    assert (dec.unique_customers, dec.total_orders, dec.total_items, dec.total_revenue, dec.total_quantity) == (1, 1, 3, Decimal("500.00"), 22)
    assert dec.avg_transaction_value == pytest.approx(500 / 3)
    yoy = {(r.year, r.month): r for r in R.revenue_yoy(R.monthly_metrics(facts, star1.dates)).collect()}
    assert yoy[(2021, 12)].prev_year_revenue == Decimal("500.00") and yoy[(2021, 12)].yoy_growth_pct == 1900.0
    assert yoy[(2020, 12)].prev_year_revenue is None

    top = [tuple(r) for r in R.top_products(facts, star1.products, star1.product_categories, star1.categories).collect()]
    assert top == [
        ('LAMP, 7" TALL', "Lighting", 3, Decimal("10470.00"), Decimal("3490.00"), 210),
        ("PIN", "Kitchen", 1, Decimal("2000.00"), Decimal("2000.00"), 10000),
        ("RED MUG", "Kitchen", 2, Decimal("30.00"), Decimal("15.00"), 12),
    ]
    segments = [(r.customer_segment, r.customer_count) for r in R.customer_segments(star1.customers).collect()]
    assert segments == [("VIP", 1), ("Premium", 1), ("Regular", 1), ("New", 1)]
    countries = [tuple(r) for r in R.country_performance(facts, star1.customers).collect()]
    assert countries[-1] == ("United Kingdom", 1, 3, Decimal("500.00"), Decimal("166.67"), Decimal("500.00"))
    assert ("Spain", 1, 2, Decimal("5000.00"), Decimal("2500.00"), Decimal("5000.00")) in countries
    days = [(r.day_name, r.transaction_count, r.total_revenue) for r in R.weekday_sales(facts, star1.dates).collect()]
    assert days == [
        ("Tuesday", 3, Decimal("500.00")),
        ("Wednesday", 1, Decimal("5000.00")),
        ("Friday", 1, Decimal("5000.00")),
        ("Saturday", 1, Decimal("0.00")),
        ("Sunday", 1, Decimal("2000.00")),
    ]
    freq = {r.product_name: (r.purchase_frequency, r.avg_sale_value) for r in R.product_frequency(facts, star1.products, date(2021, 1, 1), date(2021, 12, 31), 0).collect()}
    assert freq == {'LAMP, 7" TALL': (1, 5000.0), "PAD": (1, 0.0), "PIN": (1, 2000.0)}
    trends = [tuple(r) for r in R.category_trends(facts, star1.products, star1.product_categories, star1.categories, star1.dates).collect()]
    assert trends == [
        ("Kitchen", 2020, 12, Decimal("30.00"), 2),
        ("Kitchen", 2021, 1, Decimal("2000.00"), 1),
        ("Lighting", 2020, 12, Decimal("470.00"), 1),
        ("Lighting", 2021, 12, Decimal("10000.00"), 2),
    ]


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), empty_star(spark), new=True)


def test_second_batch_replaces_figures_and_keeps_ids(spark, batch1):
    wh = _warehouse(spark)
    load_batch(batch1, wh, LOAD_TS)
    load_batch(lines(spark, BATCH_2, first_id=100), wh, datetime(2022, 2, 1))
    customers = {r.customer_id: r for r in wh.table("dim_customers").collect()}
    one = customers[1]
    assert (one.country, one.first_purchase_date, one.last_purchase_date, one.total_orders, one.lifetime_value) == (
        "United Kingdom",
        date(2020, 12, 1),
        date(2020, 11, 30),
        1,
        Decimal("6.00"),
    )
    products = {r.stock_code: r for r in wh.table("dim_products").collect()}
    assert (products["A1"].product_id, products["A1"].description, products["A1"].unit_price) == (1, "BLUE MUG", Decimal("3.00"))
    assert products["E5"].product_id == 5
    dates = {r.full_date: r.date_id for r in wh.table("dim_dates").collect()}
    assert dates[date(2020, 11, 30)] == 6 and len(dates) == 6
    facts = wh.facts()
    assert facts.count() == 9 and facts.agg(F.sum("total_amount")).first()[0] == Decimal("12511.00")
    assert facts.select("transaction_id").distinct().count() == 9


def test_plain_reload_doubles_but_batch_reload_replaces(spark, batch1):
    wh = _warehouse(spark)
    load_batch(batch1, wh, LOAD_TS)
    load_batch(batch1, wh, LOAD_TS)
    assert wh.facts().count() == 14 and wh.facts().agg(F.sum("total_amount")).first()[0] == Decimal("25000.00")
    wh2 = _warehouse(spark)
    load_batch(batch1, wh2, LOAD_TS, batch_id="b1")
    load_batch(batch1, wh2, LOAD_TS, batch_id="b1")
    assert wh2.facts().count() == 7 and wh2.facts().agg(F.sum("total_amount")).first()[0] == Decimal("12500.00")
    assert sorted(r.transaction_id for r in wh2.facts().collect()) == list(range(1, 8))


def test_bad_customer_id_or_date_fails(spark):
    bad_customer = lines(spark, [("1", "A1", "mug", 1, "1/1/2021 8:00", 1.0, "12.0", "UK")])
    with pytest.raises(Exception):
        C.clean(bad_customer).collect()
    bad_date = lines(spark, [("1", "A1", "mug", 1, "2021-01-01 08:00", 1.0, "12", "UK")])
    with pytest.raises(Exception):
        C.clean(bad_date).collect()


def test_text_normalisation(spark):
    # Made-up descriptions with tab, no-break space and a sharp s.
    df = lines(spark, [("1", "A1", "\t straße \n", 1, "1/1/2021 8:00", 1.0, "12", " UK\t")])
    row = C.normalize_text(C.with_null_tokens(df)).first()
    assert row.description == "STRASSE" and row.country == "UK"
