"""Tests for loading sales exports (cell rows, CSV files and workbooks) and refreshing stored sales lines."""

import csv
import random
import re
from datetime import date, timedelta
from io import BytesIO
from xml.dom.minidom import parseString
from zipfile import ZipFile, is_zipfile

import pytest

from storetally.inputs import table_schema
from storetally.sales import (
    CURRENT_CELLS,
    LEGACY_CELLS,
    LoadResult,
    NoExports,
    decode_workbooks,
    clean_sales_exports,
    detect_file_layouts,
    build_load_audit,
    load_exports,
    load_workbooks,
    overwrite_product_sales,
    read_csv_exports,
    read_product_sales,
    read_workbook_files,
    refresh_sales,
    sales_workbook_load,
    parse_export_lines,
)
from storetally.xlsx import STREAM_FROM_BYTES, read_first_sheet
from tests.records import day, item, line, make_oms_order
from tests.support import collect_sorted_tuples

COMPARED_COLUMNS = (
    "order_no",
    "order_date",
    "product",
    "option_name",
    "qty",
    "price",
    "status",
)


def cells(layout: dict[str, int], **values) -> list:
    """Build a data row in the given layout, ending at the last populated cell."""
    values_by_index = {layout[name]: value for name, value in values.items()}
    return [values_by_index.get(index) for index in range(max(values_by_index) + 1)]


EXPORT_FILES = [
    [
        ["heading"] * 54,
        cells(CURRENT_CELLS, order_no="1", order_date="soon", product="tee", qty="9"),
        cells(
            CURRENT_CELLS,
            order_no="1",
            order_date="2024.03.01 10:00",
            product=" tee ",
            qty="2.7",
            price="1,000",
        ),
        cells(
            CURRENT_CELLS, order_no="1", order_date="2024-03-01", product="tee", qty="5"
        ),
        cells(
            CURRENT_CELLS,
            order_date="2024-03-02",
            product=" ",
            option_name='28", blue',
            price="-7",
        ),
        ["total"],
    ],
    [
        ["heading"] * 55,
        cells(
            LEGACY_CELLS,
            order_no="1",
            order_date="2021-01-01",
            product="tee",
            option_name="",
            qty="7",
        ),
        cells(
            LEGACY_CELLS,
            order_no="2",
            order_date="2021/01/01",
            product="tee",
            qty="two",
            status="done",
        ),
        cells(LEGACY_CELLS, order_no="3", order_date="2021-01-01"),
    ],
    [["heading"] * 38],
]
EXPECTED_LOADED_ROWS = [
    (None, day("2024-03-02"), "", '28", blue', 1, -7, ""),
    ("1", day("2024-03-01"), "tee", "", 2, 0, ""),
    ("2", day("2021-01-01"), "tee", "", 1, 0, "done"),
]


@pytest.fixture
def export_rows(rows):
    records = [
        (file_id, 10 * index, "f", row)
        for file_id, file_rows in enumerate(EXPORT_FILES)
        for index, row in enumerate(file_rows, 1)
    ]
    return rows("export_rows", *reversed(records))


def test_load_cleans_deduplicates_and_is_idempotent(export_rows, warehouse):
    for _ in range(2):
        assert load_exports(export_rows, warehouse) == LoadResult(
            merged=8, valid=5, duplicates=2, stored=3
        )
    with pytest.raises(NoExports):
        load_exports(export_rows.limit(0), warehouse)
    assert (
        collect_sorted_tuples(read_product_sales(warehouse), *COMPARED_COLUMNS)
        == EXPECTED_LOADED_ROWS
    )


def test_audit_attributes_dropped_duplicates_to_their_source_file(export_rows):
    layouts_df = detect_file_layouts(export_rows)
    audit_df = build_load_audit(
        parse_export_lines(export_rows, layouts_df), layouts_df
    ).drop("first_date", "last_date")
    assert collect_sorted_tuples(audit_df) == [
        (None, None, 8, 3, 2, 3),
        (0, "current", 5, 2, 1, 2),
        (1, "legacy", 3, 1, 1, 1),
        (2, "current", 0, 0, 0, 0),
    ]


def write_csv(path, records) -> str:
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(records)
    return str(path)


def test_csv_files_load_in_the_order_given(spark, warehouse, tmp_path, caplog):
    paths = [
        write_csv(tmp_path / f"내려받기 ({9 - index}).csv", file_rows)
        for index, file_rows in enumerate(EXPORT_FILES)
    ]
    load_exports(
        read_csv_exports(spark, [str(tmp_path / "absent.csv"), *paths]), warehouse
    )
    assert (
        collect_sorted_tuples(read_product_sales(warehouse), *COMPARED_COLUMNS)
        == EXPECTED_LOADED_ROWS
    )
    assert "absent.csv" in caplog.text
    with pytest.raises(NoExports):
        read_csv_exports(spark, [str(tmp_path / "absent.csv")])


def test_csv_reader_supports_multiline_cells(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [["a", "b"], ["two\nlines", "", "c"]])
    actual = (
        read_csv_exports(spark, [str(tmp_path)])
        .orderBy("row_no")
        .select("file_name", "cells")
        .collect()
    )
    assert actual == [("a.csv", ["a", "b"]), ("a.csv", ["two\nlines", None, "c"])]


def test_csv_row_order_is_preserved_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    path = write_csv(tmp_path / "long.csv", [[number] for number in range(2_000)])
    actual = (
        read_csv_exports(spark, [path], multi_line=False).orderBy("row_no").collect()
    )
    assert [row.cells for row in actual] == [[str(number)] for number in range(2_000)]


def workbook(sheet_rows: str) -> bytes:
    """Build an XLSX workbook with the given row XML in a sheet that is listed first but stored second."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{relationships_ns}">
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{relationships_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{relationships_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{relationships_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": f'<worksheet {main_xmlns}><sheetData><row r="1"/></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"""<sst {main_xmlns}>
            <si><r><t>린넨 </t></r><r><t>[AB1]</t></r><rPh><t>hint</t></rPh></si></sst>""",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


@pytest.mark.parametrize("padding", [0, STREAM_FROM_BYTES], ids=["small", "streamed"])
def test_read_first_sheet_parses_each_cell_type(padding):
    sheet_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c t="inlineStr"><is><t>a &amp; b</t></is></c><c r="F2" s="1"/></row>
        <row><c><v>45352.99</v></c><c><v>20240301400000005</v></c><c><v>3.9E4</v></c><c><v>-2.50</v></c></row>
        <row><c><v>1E300</v></c><c t="str"><f>A1</f><v>computed</v></c></row>"""
    assert read_first_sheet(workbook(sheet_xml + " " * padding), date_columns={0}) == [
        (2, [None, "린넨 [AB1]", "a & b", None, None, None]),
        (3, ["2024-03-01", "20240301400000005", "39000", "-2.5"]),
        (4, [None, "computed"]),
    ]


def test_unreadable_workbooks_are_skipped_and_reported(
    spark, rows, warehouse, tmp_path
):
    valid_xml = """<row r="1"><c r="BG1" t="s"><v>0</v></c></row>
        <row r="5"><c r="A5"><v>7</v></c><c r="O5"><v>45352.5</v></c><c r="T5" t="s"><v>0</v></c></row>"""
    # The last two are deliberately corrupted: a truncated archive, and malformed XML after a valid row.
    files = {
        "a.xlsx": workbook(valid_xml),
        "b.xlsx": workbook(valid_xml)[:-40],
        "c.xlsx": workbook(valid_xml.replace(">7<", ">8<") + "<row>"),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    missing_df = rows("export_workbooks", (9, "d.xlsx", None))

    load_workbooks(
        read_workbook_files(spark, [str(tmp_path / "in")]).unionByName(missing_df),
        warehouse,
    )
    actual = collect_sorted_tuples(
        read_product_sales(warehouse), "order_no", "order_date", "product_code"
    )
    assert actual == [("7", day("2024-03-01"), "AB1")]
    report = collect_sorted_tuples(
        warehouse["workbook_report"].read(),
        "file_name",
        "layout",
        "data_rows",
        "problem",
    )
    assert report[0] == ("a.xlsx", "legacy", 1, None)
    assert [problem.split(":")[0] for *_, problem in report[1:]] == [
        "unreadable",
        "unreadable",
        "missing",
    ]

    with pytest.raises(NoExports):
        load_workbooks(missing_df, warehouse)
    assert read_product_sales(warehouse).count() == 1


@pytest.mark.parametrize("width", [54, 55, 59, 70])
def test_layout_detection_counts_blank_header_cells(spark, rows, tmp_path, width):
    header = ['a, "b",\nc' * 20] * 50 + [None] * (width - 50)
    data_row = cells(
        LEGACY_CELLS if width >= 55 else CURRENT_CELLS,
        order_no="1",
        order_date="2024-03-01",
        product="t",
    )
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    xml_rows = (
        [cell_template.format(cell) if cell else "<c/>" for cell in row]
        for row in (header, data_row)
    )
    workbook_bytes = workbook("".join(f"<row>{''.join(row)}</row>" for row in xml_rows))
    single_line_header = [cell and cell.replace("\n", " ") for cell in header]
    for export_df in (
        rows("export_rows", (1, 1, "f", header), (1, 2, "f", data_row)),
        read_csv_exports(spark, [write_csv(tmp_path / "a.csv", [header, data_row])]),
        read_csv_exports(
            spark,
            [write_csv(tmp_path / "b.csv", [single_line_header, data_row])],
            multi_line=False,
        ),
        decode_workbooks(rows("export_workbooks", (1, "f", workbook_bytes))),
    ):
        assert collect_sorted_tuples(
            detect_file_layouts(export_df), "layout", "valid_rows"
        ) == [("legacy" if width >= 55 else "current", 1)]


def read_rows_with_dom(content: bytes):
    """Yield the first sheet's rows using a non-streaming DOM parser, as an independent reference."""

    def find_elements(part: str, tag: str):
        return parseString(
            ZipFile(BytesIO(content)).read(f"xl/{part}")
        ).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(entry, "t") for entry in find_elements("sharedStrings.xml", "si")
    ]
    column_letters = [
        prefix + letter
        for prefix in ("", "A", "B")
        for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ]
    for row in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        values = {}
        for cell in row.getElementsByTagName("c"):
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "t") + get_text(cell, "v")
            )
            if cell.getAttribute("s"):
                value = str(date(1899, 12, 30) + timedelta(float(value)))
            values[column_letters.index(re.sub(r"\d", "", cell.getAttribute("r")))] = (
                value
            )
        yield int(row.getAttribute("r")), [
            values.get(index) for index in range(max(values, default=0) + 1)
        ]


def test_sample_workbook_load_matches_reference_parser(spark, rows, sample_dir):
    workbooks_df = spark.read.schema(table_schema("export_workbooks")).parquet(
        f"{sample_dir}/export_workbooks.parquet"
    )
    all_files = workbooks_df.collect()
    valid_files = [file for file in all_files if is_zipfile(BytesIO(file.workbook))]
    decoded_rows = [
        (file.file_id, row_no, "", row)
        for file in valid_files
        for row_no, row in read_rows_with_dom(file.workbook)
    ]
    expected = collect_sorted_tuples(
        clean_sales_exports(rows("export_rows", *decoded_rows)), *COMPARED_COLUMNS
    )
    assert (
        len(expected) > 100
        and collect_sorted_tuples(
            sales_workbook_load(spark, sample_dir), *COMPARED_COLUMNS
        )
        == expected
    )


def test_out_of_order_refresh_matches_applying_extracts_sequentially(rows, warehouse):
    rng = random.Random(2)
    dates = ["2025-01-31", "2025-02-01", "2025-02-02", None]
    statuses = ["OSS01", "OSS02", "", None]
    stored_lines = [
        line(
            f"s{n}",
            "tee",
            on=rng.choice([*dates, "2025-02-03"]),
            status=rng.choice(statuses),
        )
        for n in range(40)
    ]
    extracted_orders = [
        make_oms_order(
            n,
            f"e{n}",
            *[item("tee")] * rng.randrange(3),
            status=rng.choice(statuses),
            on=rng.choice(dates),
            extract=n // 5,
        )
        for n in range(40)
    ]

    expected = [
        (row["order_no"], row["order_date"], row["status"]) for row in stored_lines
    ]
    for extract_id in range(8):
        extract_lines = [
            (
                row["order_no"],
                row["order_date"] and day(row["order_date"][:10]),
                row["section_status_cd"] or "",
            )
            for row in extracted_orders
            if row["extract_id"] == extract_id
            for _ in row["order_section_list"][0]["order_section_item_list"]
        ]
        replaced_dates = {
            order_date for _, order_date, _ in extract_lines if order_date
        }
        expected = [
            (order_no, order_date, status)
            for order_no, order_date, status in expected
            if not (status and order_date in replaced_dates)
        ] + extract_lines

    overwrite_product_sales(rows("stored_sales", *stored_lines), warehouse)
    rng.shuffle(extracted_orders)
    for batch in (
        extracted_orders[:15],
        extracted_orders[15:],
        extracted_orders[10:30],
        [],
    ):
        refresh_sales(rows("oms_orders", *batch), warehouse)
    assert collect_sorted_tuples(
        read_product_sales(warehouse), "order_no", "order_date", "status"
    ) == sorted(expected)


def test_first_row_is_always_treated_as_header(rows, warehouse):
    data_row = cells(
        CURRENT_CELLS, order_no="1", order_date="2024-03-01", product="tee"
    )
    result = load_exports(
        rows("export_rows", (1, 1, "f", data_row), (1, 2, "f", data_row)), warehouse
    )
    assert result == LoadResult(merged=1, valid=1, duplicates=0, stored=1)
