"""Data lake table definitions and shared constants. Schemas are declared, never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# The unknown dimension member, used for sales whose product or customer is missing or unmatched.
UNKNOWN_KEY = -1
UNKNOWN = "UNKNOWN"

# Maps column names to Spark SQL types. A nested mapping represents a struct.
Fields = Mapping[str, "str | Fields"]


def to_ddl(fields: Fields) -> str:
    """Convert a field mapping to a Spark DDL schema string."""
    return ", ".join(
        (
            f"{name} {dtype}"
            if isinstance(dtype, str)
            else f"{name} struct<{to_ddl(dtype)}>"
        )
        for name, dtype in fields.items()
    )


@dataclass(frozen=True)
class Table:
    """A table's data lake zone, name, schema and storage layout.

    Each file is sorted by ``sort_by``, so filters on that column can skip most of its pages. If
    ``partition_by`` is not in ``fields``, it is a hidden partition column derived from the month of
    ``sort_by`` and appears only in directory names.
    """

    zone: str
    name: str
    fields: Fields = field(compare=False, repr=False)
    partition_by: str | None = None
    sort_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def schema(self) -> str:
        return to_ddl(self.fields)

    @property
    def hides_partition(self) -> bool:
        return self.partition_by is not None and self.partition_by not in self.fields

    @property
    def stored_schema(self) -> str:
        return (
            f"{self.schema}, {self.partition_by} int"
            if self.hides_partition
            else self.schema
        )

    def by_month(self, zone: str, name: str, **extra_fields: str) -> Table:
        """Derive a table with these fields plus ``extra_fields``, partitioned by ``month_id``."""
        fields = {**self.fields, **extra_fields, "month_id": "int"}
        return Table(zone, name, fields, partition_by="month_id", sort_by=self.sort_by)


# Inbox: incoming files, one row per line of text.

_FILE_LINE_FIELDS = {
    "file_name": "string",
    "line_no": "bigint",
    "uploaded_at": "timestamp",
    "line_text": "string",
}
ORDER_FILE_LINES = Table(
    "inbox", "order_file_lines", {**_FILE_LINE_FIELDS, "ingestion_date": "string"}
)
PRODUCT_FILE_LINES = Table("inbox", "product_file_lines", _FILE_LINE_FIELDS)
USER_FILE_LINES = Table("inbox", "user_file_lines", _FILE_LINE_FIELDS)

# Bronze: raw feeds as exported by the shop.

# The header row of every order file.
ORDER_HEADER = "InvoiceNo,ProductID,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
ORDER_FIELDS = [
    "invoiceno",
    "productid",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
]
ORDERS_RAW = Table(
    "bronze",
    "orders_raw",
    dict.fromkeys([*ORDER_FIELDS, "ingestion_date"], "string"),
    partition_by="ingestion_date",
)
PRODUCTS_RAW = Table(
    "bronze",
    "products_raw",
    {
        "id": "bigint",
        "title": "string",
        "description": "string",
        "category": "string",
        "price": "double",
        "discountpercentage": "double",
        "rating": "double",
        "stock": "int",
        "tags": "array<string>",
        "brand": "string",
        "sku": "string",
        "weight": "double",
        "dimensions": {"width": "double", "height": "double", "depth": "double"},
        "warrantyinformation": "string",
        "shippinginformation": "string",
        "availabilitystatus": "string",
        "minimumorderquantity": "int",
    },
)
_ADDRESS_FIELDS = {
    "address": "string",
    "city": "string",
    "state": "string",
    "statecode": "string",
    "postalcode": "string",
    "coordinates": {"lat": "double", "lng": "double"},
    "country": "string",
}
USERS_RAW = Table(
    "bronze",
    "users_raw",
    {
        "id": "bigint",
        "firstname": "string",
        "lastname": "string",
        "age": "int",
        "gender": "string",
        "email": "string",
        "phone": "string",
        "username": "string",
        "address": _ADDRESS_FIELDS,
        "university": "string",
        "company": {
            "department": "string",
            "name": "string",
            "title": "string",
            "address": _ADDRESS_FIELDS,
        },
        "role": "string",
    },
)
PRODUCTS_NEXT = Table("bronze", "products_next", PRODUCTS_RAW.fields)
USERS_NEXT = Table("bronze", "users_next", USERS_RAW.fields)
COUNTRY_ALIASES = Table(
    "bronze", "country_aliases", {"spelling": "string", "country_code": "string"}
)

# Quarantine: rejected and malformed input records.

REJECTED_ORDERS = Table(
    "quarantine", "rejected_orders", {**ORDERS_RAW.fields, "reason": "string"}
)
MALFORMED_PRODUCTS = Table("quarantine", "malformed_products", {"line_text": "string"})
MALFORMED_USERS = Table("quarantine", "malformed_users", {"line_text": "string"})

# Silver: typed, cleaned and deduplicated feeds.

ORDERS_CLEAN = Table(
    "silver",
    "orders_clean",
    {
        "invoiceno": "string",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "line_amount": "double",
        "customer_id": "bigint",
        "country": "string",
        "is_return": "boolean",
        "invoice_date": "date",
    },
    partition_by="month_id",
    sort_by="invoice_date",
)
ORDERS_COMPLETED = replace(
    ORDERS_CLEAN,
    name="orders_completed",
    fields={
        **ORDERS_CLEAN.fields,
        "country_filled": "boolean",
        "customer_filled": "boolean",
    },
)
PRODUCTS_CLEAN = Table(
    "silver",
    "products_clean",
    {
        "product_id": "bigint",
        "title": "string",
        "category": "string",
        "brand": "string",
        "catalog_price": "double",
        "discounted_price": "double",
        "stock": "int",
        "width": "double",
        "height": "double",
        "depth": "double",
    },
)
USERS_CLEAN = Table(
    "silver",
    "users_clean",
    {
        "customer_id": "bigint",
        "firstname": "string",
        "lastname": "string",
        "email": "string",
        "city": "string",
        "country": "string",
        "company_name": "string",
    },
)

# Gold: the star schema and the tables published from it.

DIM_DATE = Table(
    "gold",
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "quarter": "int",
    },
)
DIM_PRODUCT = Table(
    "gold",
    "dim_product",
    {
        "product_id": "bigint",
        "title": "string",
        "category": "string",
        "brand": "string",
        "catalog_price": "double",
        "discounted_price": "double",
    },
)
DIM_CUSTOMER = Table("gold", "dim_customer", USERS_CLEAN.fields)
KEYED_CUSTOMERS = Table(
    "gold", "dim_customer_keyed", {**DIM_CUSTOMER.fields, "version_count": "bigint"}
)
FACT_SALES = Table(
    "gold",
    "fact_sales",
    {
        "invoiceno": "string",
        "date_id": "int",
        "product_id": "bigint",
        "customer_id": "bigint",
        "country": "string",
        "quantity": "int",
        "unit_price": "double",
        "line_amount": "double",
        "is_return": "boolean",
    },
    partition_by="month_id",
    sort_by="date_id",
)
FACT_SALES_LOSSLESS = replace(FACT_SALES, name="fact_sales_lossless")
SALES_WIDE = Table(
    "gold",
    "sales_wide",
    {
        "invoiceno": "string",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month_name": "string",
        "product_id": "bigint",
        "title": "string",
        "category": "string",
        "brand": "string",
        "customer_id": "bigint",
        "firstname": "string",
        "lastname": "string",
        "city": "string",
        "company_name": "string",
        "customer_country": "string",
        "delivery_country": "string",
        "quantity": "int",
        "unit_price": "double",
        "line_amount": "double",
        "is_return": "boolean",
    },
)
