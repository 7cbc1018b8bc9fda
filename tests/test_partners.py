"""Tests for the materialized table of products bought together."""

from tests.support import assert_rows_equal, data_files, create_df, make_sale
from tillhouse.model import FACT_SALES
from tillhouse.plans.partners import PRODUCT_PARTNERS, product_partners
from tillhouse.plans.warehouse import Warehouse


def test_product_pairs_table_is_rebuilt_only_when_fact_changes(spark, lake, empty_dir):
    def append_baskets(num_baskets: int, *product_ids: int) -> None:
        invoice_numbers = [f"{product_ids} {i}" for i in range(num_baskets)]
        sales = [
            make_sale(invoiceno=invoice_no, product_id=product_id)
            for invoice_no in invoice_numbers
            for product_id in product_ids
        ]
        lake.append(FACT_SALES, create_df(spark, FACT_SALES, sales))

    def get_pairs(**kwargs):
        pairs_df = product_partners(Warehouse(spark, empty_dir, lake.root), **kwargs)
        return pairs_df.filter("product_id = 1").select(
            "partner_id", "place", "pair_count"
        )

    append_baskets(4, 1, 2)
    append_baskets(3, 1, 3)
    append_baskets(2, 1, 4)
    assert_rows_equal(get_pairs(), [(2, 1, 4), (3, 2, 3)])
    files_before = data_files(lake.path(PRODUCT_PARTNERS))
    assert_rows_equal(get_pairs(k=1), [(2, 1, 4)])
    assert_rows_equal(get_pairs(min_count=4), [(2, 1, 4)])
    assert_rows_equal(get_pairs(min_count=2), [(2, 1, 4), (3, 2, 3), (4, 3, 2)])
    assert data_files(lake.path(PRODUCT_PARTNERS)) == files_before != {}

    append_baskets(3, 4, 1)
    assert_rows_equal(get_pairs(), [(4, 1, 5), (2, 2, 4), (3, 3, 3)])
