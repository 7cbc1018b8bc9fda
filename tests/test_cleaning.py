"""Tests for bronze-to-silver cleaning."""

from datetime import date

from tests.support import assert_rows_equal, create_df, make_order, collect_rows
from tillhouse.model import COUNTRY_ALIASES, ORDERS_RAW, PRODUCTS_RAW, USERS_RAW
from tillhouse.operators import cleaning


def clean_order_rows(spark, aliases, *rows):
    return cleaning.clean_orders(create_df(spark, ORDERS_RAW, rows), aliases)


def test_valid_order_is_cast_to_typed_columns(spark, aliases):
    expected_row = ("1001", 1, 2, 5.0, 10.0, 1, "FR", False, date(2026, 5, 3))
    assert collect_rows(clean_order_rows(spark, aliases, make_order())) == [
        expected_row
    ]


def test_rejected_rows_are_quarantined_unchanged_with_first_failure_reason(
    spark, aliases
):
    invalid_cases = [
        (make_order(ingestion_date=None, quantity=None), "no_ingestion_date"),
        (make_order(quantity="1.5", unitprice="0"), "null_quantity"),
        (make_order(unitprice=" $5 ", invoicedate=""), "null_price"),
        (make_order(unitprice="-0.0", invoicedate=""), "zero_price"),
        (make_order(invoicedate="31/02/2026", unitprice="-5"), "null_date"),
        (make_order(unitprice="-5"), "sign_conflict"),
        (make_order(unitprice="-5"), "sign_conflict"),
    ]
    rows = [row for row, _ in invalid_cases]
    rejected_df = cleaning.rejected_orders(
        create_df(spark, ORDERS_RAW, [make_order(), *rows])
    )
    assert_rows_equal(
        rejected_df, [(*row.values(), reason) for row, reason in invalid_cases]
    )
    assert clean_order_rows(spark, aliases, *rows).isEmpty()


def test_valid_edge_case_rows_are_retained(spark, aliases):
    rows = [
        make_order(invoiceno="nothing", quantity="0"),
        make_order(invoiceno="two negatives", quantity="-2", unitprice="-5"),
        make_order(invoiceno="guest", customerid="", productid="n/a"),
        make_order(invoiceno="C1001"),
        make_order(invoiceno="c1001"),
        make_order(invoiceno=""),
        make_order(invoiceno=None),
        make_order(invoiceno=None, quantity="-1"),
    ]
    assert_rows_equal(
        clean_order_rows(spark, aliases, *rows).select(
            "invoiceno", "line_amount", "is_return"
        ),
        [
            ("nothing", 0.0, False),
            ("two negatives", 10.0, True),
            ("guest", 10.0, False),
            ("C1001", 10.0, True),
            ("c1001", 10.0, False),
            ("", 10.0, False),
            (None, 10.0, None),
            (None, -5.0, True),
        ],
    )


def test_deduplicates_after_standardizing_and_keeps_corrections(spark, aliases):
    duplicate = make_order(
        invoicedate="3/5/2026", country=" frnace", ingestion_date="2026-06-01"
    )
    rows = [
        make_order(),
        duplicate,
        make_order(productid="001", unitprice="5e0"),
        make_order(quantity="-1"),
    ]
    assert_rows_equal(
        clean_order_rows(spark, aliases, *rows).select("quantity"), [(2,), (-1,)]
    )


def test_only_known_aliases_map_to_country_codes_regardless_of_lookup_size(
    spark, aliases
):
    unmatched = dict.fromkeys(
        ["FR", "USA", "U.S.A.", "France\t", "Spain\xa0", "", None], "UNKNOWN"
    )
    expected = {" frnace ": "FR", "u.s.a": "US", "Pays-Bas": "NL"} | unmatched
    df = create_df(
        spark, "given string, country string", [(text, text) for text in expected]
    )
    extra_aliases = [(f"LAND {i}", "ES") for i in range(cleaning.MAX_INLINE_ALIASES)]
    for aliases_df in (
        aliases,
        aliases.union(create_df(spark, COUNTRY_ALIASES, extra_aliases)),
    ):
        assert_rows_equal(
            cleaning.standardize_countries(df, aliases_df), list(expected.items())
        )


def test_clean_products_defaults_brand_applies_discount_and_flattens_dimensions(spark):
    lamp = {"id": 1, "title": "Lamp", "price": 9.99, "discountpercentage": 12.5}
    with_dimensions = {
        "brand": "",
        "price": 2.0,
        "discountpercentage": 150.0,
        "dimensions": {"width": 3.0},
    }
    rows = [
        lamp,
        lamp | {"description": "unused"},
        lamp | {"title": "lamp"},
        with_dimensions,
    ]
    products_df = cleaning.clean_products(create_df(spark, PRODUCTS_RAW, rows))
    assert_rows_equal(
        products_df.select("product_id", "title", "brand", "discounted_price", "width"),
        [
            (1, "Lamp", "UNKNOWN", 8.74, None),
            (1, "lamp", "UNKNOWN", 8.74, None),
            (None, None, "", -1.0, 3.0),
        ],
    )


def test_clean_users_selects_home_address_and_preserves_text(spark):
    user = {
        "id": 1,
        "firstname": " Éa ",
        "address": {"city": "Home", "country": "United States"},
        "company": {"name": "Lumo", "address": {"city": "Work", "country": "Spain"}},
    }
    users_df = cleaning.clean_users(
        create_df(spark, USERS_RAW, [user, user | {"age": 9}, {}])
    )
    assert_rows_equal(
        users_df,
        [(1, " Éa ", None, None, "Home", "United States", "Lumo"), (None,) * 7],
    )
