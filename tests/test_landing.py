"""Tests for lossless landing and permissive parsing of raw lines. Malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from tests.odd_shop import DIRTY_ORDER_LINES
from tests.support import (
    assert_rows_equal,
    data_files,
    create_df,
    get_physical_plan,
    collect_rows,
    collect_column,
)
from tillhouse.model import ORDER_FILE_LINES, ORDER_HEADER, PRODUCTS_RAW
from tillhouse.sources import catalog, order_files, snapshots

MONDAY, TUESDAY = "2026-06-29", "2026-06-30"
EDGE_CASE_LINES = [
    *DIRTY_ORDER_LINES,
    '""',
    '"a,b",c',
    "\\",
    "a\0b,c",
    "é,🎁",
    "x," * 30_000,
    "1",
    "1",
]
EDGE_CASE_LINES += ["\t", " \t ", "\x01\x1f"]


def create_upload_df(spark, ingestion_date: str, lines: list[str]):
    numbered_lines = enumerate([ORDER_HEADER, *lines], 1)
    rows = [
        {"line_no": line_no, "line_text": text, "ingestion_date": ingestion_date}
        for line_no, text in numbered_lines
    ]
    return create_df(spark, ORDER_FILE_LINES, rows)


def reference_parse_lines(lines: list[str], ingestion_date: str) -> list[tuple]:
    return [
        (*(line.split(",") + [""] * 7)[:7], ingestion_date)
        for line in lines
        if line.strip(" ")
    ]


def write_snapshot_file(spark, tmp_path, lines: list[str]) -> str:
    path = str(tmp_path / "snapshot")
    snapshots.land_snapshot(
        create_df(spark, "line_text string", [(line,) for line in lines]), path
    )
    return path


def test_landed_order_lines_round_trip_unchanged(spark, tmp_path):
    order_files.land_partition(
        create_upload_df(spark, MONDAY, EDGE_CASE_LINES), str(tmp_path)
    )
    expected = [(MONDAY, line) for line in EDGE_CASE_LINES if line.strip(" ")]
    assert_rows_equal(order_files.read_landed_lines(spark, str(tmp_path)), expected)
    for path in data_files(tmp_path):
        assert Path(path).read_text(encoding="utf-8").startswith(ORDER_HEADER + "\n")


def test_lines_are_split_at_every_comma(spark, tmp_path):
    upload_df = create_upload_df(spark, MONDAY, EDGE_CASE_LINES)
    order_files.land_partition(upload_df, str(tmp_path))
    order_files.register_orders_view(spark, "awkward_orders", str(tmp_path))
    expected = reference_parse_lines(EDGE_CASE_LINES, MONDAY)
    assert_rows_equal(order_files.scan_orders_csv(spark, str(tmp_path)), expected)
    assert_rows_equal(spark.table("awkward_orders"), expected)
    assert_rows_equal(order_files.split_order_lines(upload_df), expected)


def test_lands_csv_with_nonstandard_header_bom_and_crlf(spark, tmp_path):
    source_path = tmp_path / "orders.csv"
    landing_path = str(tmp_path / "landed")
    source_path.write_bytes("\r\n".join(["a,b", *EDGE_CASE_LINES]).encode("utf-8-sig"))
    order_files.land_order_files(
        spark, str(source_path), landing_path, date.fromisoformat(MONDAY)
    )
    expected = [(MONDAY, line) for line in EDGE_CASE_LINES if line.strip(" ")]
    assert_rows_equal(order_files.read_landed_lines(spark, landing_path), expected)


@pytest.mark.parametrize("lines", [["new"], []])
def test_upload_overwrites_only_its_own_partition(spark, tmp_path, lines):
    path = str(tmp_path)
    order_files.land_partition(create_upload_df(spark, MONDAY, ["kept"]), path)
    order_files.land_partition(create_upload_df(spark, TUESDAY, ["old"]), path)
    monday_files = data_files(tmp_path / f"ingestion_date={MONDAY}")
    order_files.land_partition(create_upload_df(spark, TUESDAY, lines), path)

    expected = [(MONDAY, "kept"), *((TUESDAY, line) for line in lines)]
    assert_rows_equal(order_files.read_landed_lines(spark, path), expected)
    assert data_files(tmp_path / f"ingestion_date={MONDAY}") == monday_files


def test_registered_view_discovers_and_prunes_partitions_without_modifying_files(
    spark, tmp_path
):
    order_files.land_partition(create_upload_df(spark, MONDAY, ["1"]), str(tmp_path))
    order_files.register_orders_view(spark, "dated_orders", str(tmp_path))
    order_files.land_partition(create_upload_df(spark, TUESDAY, ["2"]), str(tmp_path))
    files_before = data_files(tmp_path)
    assert collect_column(spark.table("dated_orders"), "ingestion_date") == [MONDAY]

    order_files.register_orders_view(spark, "dated_orders", str(tmp_path))
    tuesday_df = spark.table("dated_orders").filter(f"ingestion_date = '{TUESDAY}'")
    assert collect_column(tuesday_df, "invoiceno") == ["2"]
    assert MONDAY not in get_physical_plan(tuesday_df)
    assert data_files(tmp_path) == files_before


def test_refuses_to_drop_managed_table(spark):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        catalog.drop_view_or_external_table(spark, "precious")
    assert spark.table("precious").count() == 3


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    write_snapshot_file(spark, tmp_path, ["old"])
    lines = [' {"a": "\\u00e9"} ', "cut {", "cut {"]
    path = write_snapshot_file(spark, tmp_path, ["", *lines])
    assert_rows_equal(snapshots.landed_lines(spark, path), [(line,) for line in lines])


def test_snapshot_preserves_leading_byte_order_mark(spark, tmp_path):
    path = write_snapshot_file(spark, tmp_path, ["\ufeff{}"])
    assert_rows_equal(snapshots.landed_lines(spark, path), [("\ufeff{}",)])


def test_view_registration_ignores_temp_views_with_same_name(spark, tmp_path):
    path = write_snapshot_file(spark, tmp_path, ['{"id": 7}'])
    for name in ("shadowed", "shadowed_files"):
        spark.range(3).createOrReplaceTempView(name)
    for _ in range(2):
        snapshots.register_snapshot_view(spark, "shadowed", path, {"id": "bigint"})
    assert collect_column(
        spark.table(catalog.qualify_table_name(spark, "shadowed")), "id"
    ) == [7]
    assert spark.table("shadowed").count() == 3


def test_json_keys_are_case_insensitive_at_every_nesting_level(spark, tmp_path):
    line = (
        '{"extra": {"id": 9}, "COMPANY": {"Address": {"coordinates": {"LAT": 1.5, "lng": "n/a"},'
        ' "postalCode": "00123"}}, "firstName": " \\u00c9a\\n", "ID": 50000000001, "age": "n/a"}'
    )
    users_df = snapshots.scan_users_jsonl(
        spark, write_snapshot_file(spark, tmp_path, [line])
    )
    nested_columns = ["company.address.postalcode", "company.address.coordinates"]
    assert collect_rows(
        users_df, "id", "firstname", "age", "address", *nested_columns
    ) == [(50000000001, " Éa\n", None, None, "00123", (1.5, None))]


def test_preserves_arrays_and_json_like_strings(spark, tmp_path):
    line = '{"tags": ["b", null, "b"], "title": "\\"Price\\": 3", "price": 1e2, "dimensions": {}}'
    path = write_snapshot_file(
        spark, tmp_path, [line, '{"tags": null, "brand": "null"}']
    )
    snapshots.register_snapshot_view(
        spark, "listed_products", path, PRODUCTS_RAW.fields
    )
    for products_df in (
        snapshots.scan_products_jsonl(spark, path),
        spark.table("listed_products"),
    ):
        assert_rows_equal(
            products_df.select("tags", "title", "price", "dimensions", "brand"),
            [
                (["b", None, "b"], '"Price": 3', 100.0, [None] * 3, None),
                (*[None] * 4, "null"),
            ],
        )


def test_lines_other_than_a_single_json_object_are_treated_as_malformed(
    spark, tmp_path
):
    malformed = [
        *(
            '{"id": 1',
            '{"id": 1} and more',
            '{"id": 1}{"id": 2}',
            '{"id": 1},{"id": 2}',
        ),
        *('[{"id": 1}]', "{'id': 1}", '{"id": NaN}', "null", "7", '"text"', "timeout"),
        *('{"id":1},{"id":2}]', '{"id":3},null] trailing text'),
    ]
    path = write_snapshot_file(
        spark, tmp_path, [*malformed, "", "  ", "{}", ' {"id": 3} ']
    )
    assert_rows_equal(
        snapshots.scan_products_jsonl(spark, path).select("id"), [(None,), (3,)]
    )
    assert_rows_equal(
        snapshots.read_malformed_lines(spark, path), [(line,) for line in malformed]
    )
