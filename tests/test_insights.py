"""Tests for customer, product and return analytics, using edge cases and brute-force references."""

import calendar
import random
import re
from collections import Counter
from datetime import date, timedelta

from tests import odd_shop
from tests.support import assert_rows_equal, create_df, collect_rows, make_sale
from tillhouse.model import FACT_SALES, USERS_RAW
from tillhouse.operators import customers, products, returns, trailing


def reference_customer_links(users: list[dict]) -> list[tuple]:
    accounts = [user for user in users if user["id"] is not None]
    parent = {user["id"]: user["id"] for user in accounts}

    def find_root(account_id):
        while parent[account_id] != account_id:
            account_id = parent[account_id]
        return account_id

    first_id_by_contact = {}
    for user in accounts:
        email = (user.get("email") or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", user.get("phone") or "")
        contacts = {("email", email): email, ("phone", phone): phone.strip("0")}
        for contact in (contact for contact, value in contacts.items() if value):
            linked_id = first_id_by_contact.setdefault(contact, user["id"])
            min_root, max_root = sorted([find_root(user["id"]), find_root(linked_id)])
            parent[max_root] = min_root
    component_sizes = Counter(map(find_root, parent))
    return [
        (account_id, find_root(account_id), component_sizes[find_root(account_id)])
        for account_id in parent
    ]


def test_links_accounts_in_long_chains_and_large_cliques(spark):
    ids = random.Random(3).sample(range(1000, 9000), 300)
    chain_users = [
        {
            "id": account_id,
            "email": f"{i // 2}@chain.test",
            "phone": f"+999 {(i + 1) // 2}",
        }
        for i, account_id in enumerate(ids[:150])
    ]
    shared_email_users = [
        {"id": account_id, "email": " Same@shop.test"} for account_id in ids[150:]
    ]
    unlinked_users = [
        {"id": 1, "email": "555", "phone": "000"},
        {"id": 2, "email": "", "phone": "555"},
        {"id": 3, "email": " ", "phone": "0-0-0"},
        {"id": None, "email": "555", "phone": "555"},
    ]
    users = chain_users + shared_email_users + unlinked_users + chain_users[:5]
    links_df = customers.link_duplicate_customers(create_df(spark, USERS_RAW, users))
    assert_rows_equal(links_df, reference_customer_links(users))


def test_links_edge_case_accounts_without_broadcast(spark, no_broadcast):
    users = odd_shop.generate_feeds()[USERS_RAW]
    links_df = customers.link_duplicate_customers(create_df(spark, USERS_RAW, users))
    assert_rows_equal(links_df, reference_customer_links(users))


def test_tied_customers_get_equal_rfm_scores(spark):
    sales = [
        make_sale(customer_id=customer_id, quantity=units)
        for customer_id, units in enumerate([1, 1, 1, 2, 3])
    ]
    out_of_window = [
        make_sale(customer_id=9, date_id=20250630),
        make_sale(customer_id=9, date_id=20260701),
    ]
    scores_df = customers.customer_rfm(
        create_df(spark, FACT_SALES, sales + out_of_window), date(2026, 6, 30)
    )
    assert_rows_equal(
        scores_df.select("customer_id", "recency_score", "monetary_score"),
        [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 4), (4, 1, 5)],
    )


def test_rolling_revenue_matches_brute_force(spark):
    rng = random.Random(6)
    days = [date(2023, 11, 25) + timedelta(days=rng.randrange(250)) for _ in range(900)]
    transactions = [(day, rng.randrange(-1, 300), rng.randrange(-2, 9)) for day in days]

    def get_window_start(day: date) -> date:
        year, month = divmod(day.year * 12 + day.month - 1 - 3, 12)
        return date(
            year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
        )

    expected = []
    for day in set(days):
        window_rows = [
            row for row in transactions if get_window_start(day) <= row[0] <= day
        ]
        daily_revenue = sum(
            10.0 * units for sale_date, _, units in window_rows if sale_date == day
        )
        customer_count = len({customer_id for _, customer_id, _ in window_rows} - {-1})
        expected.append(
            (
                "FR",
                day,
                daily_revenue,
                sum(10.0 * units for *_, units in window_rows),
                customer_count,
            )
        )
    sales = [
        make_sale(date_id=int(f"{d:%Y%m%d}"), customer_id=c, quantity=q)
        for d, c, q in transactions
    ]
    assert_rows_equal(
        trailing.rolling_revenue_by_country(create_df(spark, FACT_SALES, sales)),
        expected,
    )


def test_extreme_amount_does_not_affect_precision_of_later_windows(spark):
    sales = [
        make_sale(date_id=20260101, unit_price=1e30),
        make_sale(date_id=20260301),
        make_sale(),
    ]
    rolling_df = trailing.rolling_revenue_by_country(
        create_df(spark, FACT_SALES, sales)
    )
    assert collect_rows(
        rolling_df.filter("full_date = '2026-05-03'"), "trailing_revenue"
    ) == [(20.0,)]


def test_return_matches_latest_purchase_on_or_before_return_date(spark):
    purchases = [("1", 20260502), (None, 20260504), ("2", 20260504), ("3", 20260509)]
    sales = [
        make_sale(invoiceno=invoice_no, date_id=date_id)
        for invoice_no, date_id in purchases
    ]
    sales += [
        make_sale(date_id=date_id, quantity=-1)
        for date_id in (20260501, 20260502, 20260508)
    ]
    matches_df = returns.match_returns_to_sales(create_df(spark, FACT_SALES, sales))
    actual = collect_rows(
        matches_df.orderBy("return_date"), "sale_invoiceno", "days_to_return"
    )
    assert actual == [(None, None), ("1", 0), ("2", 4)]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark):
    quantities = {1: 80, 2: 15, 3: 5, 4: 0, 5: -3, -1: 50}
    fact_df = create_df(
        spark,
        FACT_SALES,
        [make_sale(product_id=p, quantity=q) for p, q in quantities.items()],
    )
    assert_rows_equal(
        products.product_abc_classes(fact_df),
        [(1, 800.0, 1, 0.8, "A"), (2, 150.0, 2, 0.95, "B"), (3, 50.0, 3, 1.0, "C")],
    )
