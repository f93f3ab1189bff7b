"""Tests for file I/O, warehouse reads and schema validation."""

from __future__ import annotations

import io
import itertools
import math
import zipfile
from datetime import date, datetime
from xml.etree import ElementTree

import pytest
from pyspark.errors import NumberFormatException, PythonException
from pyspark.sql.types import StructType

from leadvalue import Settings
from leadvalue.plans.labels.label_file import label_table
from leadvalue.plans.labels.training import training_table
from leadvalue.session import configured
from leadvalue.sources import (
    Sources,
    csv_files,
    date_cells,
    load_table,
    save_table,
    worksheet,
)
from leadvalue.sources.csv_files import read_csv, read_csv_text, write_csv
from leadvalue.sources.loader import load_table_parts
from leadvalue.sources.schemas import conform
from leadvalue.sources.text_tables import NULL_TOKENS, infer_types
from leadvalue.sources.warehouse import Warehouse
from leadvalue.sources.workbooks import to_arrow_uri, read_workbooks, write_workbooks
from tests.helpers import executed_plan, largest_task_share, rows_of, create_dataframe

# Synthetic edge cases for escaping and parsing: every pair of special characters, plus a few literal strings.
SPECIAL_CHARS = [
    '"',
    "\\",
    ",",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "\0",
    "\N{BYTE ORDER MARK}",
    "<",
    "&",
    "'",
    "é",
    "😀",
]
EDGE_CASE_STRINGS = [
    *SPECIAL_CHARS,
    *map("".join, itertools.product(SPECIAL_CHARS, repeat=2)),
    *(
        f"a{first}{second}b"
        for first, second in itertools.product(SPECIAL_CHARS, repeat=2)
    ),
    *[
        "None",
        "02134",
        " NA",
        '"""',
        '","',
        '"a"',
        "_x0041_",
        "_x005F_",
        "long " * 20_000,
    ],
]


@pytest.mark.parametrize("suffix", ["csv", "xlsx", "parquet"])
def test_round_trip_preserves_edge_case_strings_and_numbers(spark, tmp_path, suffix):
    ids = itertools.cycle([2**63 - 1, -(2**63), 2**53 + 1, 0, None])
    amounts = itertools.cycle([0.1 + 0.2, 1e300, 5e-324, -1.0, None, 12345678.9])
    records = [(text, next(ids), next(amounts), text) for text in EDGE_CASE_STRINGS] + [
        (None,) * 4
    ] * 2
    df = create_dataframe(
        spark, records, "first string, id bigint, amount double, `last one` string"
    ).repartition(3)
    save_table(df, f"{tmp_path}/table.{suffix}")
    assert rows_of(
        load_table(spark, f"{tmp_path}/table.{suffix}", df.schema)
    ) == rows_of(df)


@pytest.mark.parametrize("suffix", ["csv", "xlsx"])
def test_round_trip_preserves_datetimes_booleans_and_empty_tables(
    spark, tmp_path, suffix
):
    record = (datetime(2022, 3, 13, 2, 30, 0, 123456), date(1931, 2, 3), True)
    for name, records in {"one": [record], "none": []}.items():
        df = create_dataframe(
            spark, records, "time timestamp_ntz, day date, flag boolean"
        )
        save_table(df, f"{tmp_path}/{name}.{suffix}")
        assert (
            rows_of(load_table(spark, f"{tmp_path}/{name}.{suffix}", df.schema))
            == records
        )


@pytest.mark.parametrize(
    ("line_break", "is_split"), [("", True), ("\n", False), ("\r", False)]
)
def test_large_csv_is_split_unless_multiline(
    spark, tmp_path, monkeypatch, line_break, is_split
):
    records = [
        (row_id, f'say "{row_id}"{line_break if row_id == 900 else ""},')
        for row_id in range(1000)
    ]
    df = create_dataframe(spark, records, "id int, text string")
    write_csv(df.coalesce(1), f"{tmp_path}/large")
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1000)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        loaded_df = read_csv(spark, f"{tmp_path}/large", df.schema)
        assert rows_of(loaded_df) == records and largest_task_share(loaded_df) < 0.5
        assert ("Exchange" not in executed_plan(loaded_df)) == is_split


def test_null_tokens_are_read_as_null(spark, tmp_path):
    df = create_dataframe(
        spark, [(1, token) for token in NULL_TOKENS], "id int, text string"
    )
    write_csv(df, f"{tmp_path}/words")
    assert rows_of(read_csv(spark, f"{tmp_path}/words", df.schema)) == [
        (1, None)
    ] * len(NULL_TOKENS)


def test_type_inference_uses_all_values(spark, tmp_path):
    examples_by_type = {
        "bigint": [["007", " -3 ", "NA"], [str(2**63 - 1), "+1", ""]],
        "double": [["1", "2.", "1e3"], ["1", "2", str(2**63)], ["", "nan", "N/A"]],
        "string": [["1", "2", "12d"], ["1", "2", " "], ["1", "2", "inf"]],
    }
    dtypes, columns = zip(
        *(
            (dtype, column)
            for dtype, examples in examples_by_type.items()
            for column in examples
        )
    )
    lines = [[f"c{index}" for index in range(len(columns))], *zip(*columns)]
    (tmp_path / "fields.csv").write_text("\n".join(map(",".join, lines)))
    inferred = (
        infer_types(read_csv_text(spark, f"{tmp_path}/fields.csv"))
        .orderBy("column_no")
        .collect()
    )
    assert tuple(row.inferred_type for row in inferred) == dtypes
    assert [(row.n_missing, row.n_present) for row in inferred[:5]] == [
        (1, 2),
        (1, 2),
        (0, 3),
        (0, 3),
        (3, 0),
    ]
    assert (
        tuple(dtype for _, dtype in load_table(spark, f"{tmp_path}/fields.csv").dtypes)
        == dtypes
    )


def test_string_columns_are_inferred_consistently_across_table_parts(spark, tmp_path):
    (tmp_path / "train.csv").write_text("zip,age\nNONE,1\n")
    (tmp_path / "test.csv").write_text("zip,age\n02134,2\n")
    parts = load_table_parts(spark, [f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"])
    assert list(map(rows_of, parts)) == [[("NONE", 1)], [("02134", 2)]]


def test_arrays_are_written_to_csv_as_json(spark, tmp_path):
    save_table(
        create_dataframe(spark, [([1, None],)], "numbers array<int>"),
        f"{tmp_path}/packed.csv",
    )
    assert rows_of(load_table(spark, f"{tmp_path}/packed.csv")) == [("[1,null]",)]


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("id,name\n1,a\nx,b\n")
    with pytest.raises(NumberFormatException):
        read_csv(
            spark, f"{tmp_path}/ids.csv", StructType.fromDDL("id bigint, name string")
        ).collect()


def test_unknown_extension_loads_empty_table_and_raises_on_save(spark, tmp_path):
    loaded_df = load_table(spark, f"{tmp_path}/labels.txt")
    assert (loaded_df.dtypes, loaded_df.count()) == ([("ltv", "double")], 0)
    with pytest.raises(ValueError, match="must end in"):
        save_table(loaded_df, f"{tmp_path}/labels.txt")


def test_large_group_is_split_across_workbooks(spark, tmp_path):
    df = create_dataframe(
        spark,
        [("A & B", 1.5)] * 25 + [("a/b", 2.0), (None, math.nan)],
        "carrier string, rate double",
    )
    path = f"{tmp_path}/rate sheets"
    assert (
        write_workbooks(
            df, path, one_per="carrier", sheets=["Rates", "Copy"], rows_per_workbook=10
        )
        == 5
    )
    assert rows_of(read_workbooks(spark, path)) == [
        (None, None),
        *[("A & B", 1.5)] * 25,
        ("a/b", 2.0),
    ]
    with pytest.raises(FileExistsError):
        write_workbooks(df, path)


def test_workbook_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "one.xlsx").write_bytes(
        worksheet.build_workbook({"S": [["a", "b"], [1, "x"]]})
    )
    (tmp_path / "two.XLSX").write_bytes(
        worksheet.build_workbook({"S": [[], ["b", "a"], ["y", 2]]})
    )
    (tmp_path / "~$one.xlsx").write_bytes(b"the lock file of an open workbook")
    assert rows_of(read_workbooks(spark, str(tmp_path))) == [(1, "x"), (2, "y")]
    with pytest.raises(PythonException, match="lacks the columns c"):
        read_workbooks(spark, str(tmp_path), StructType.fromDDL("c int"))


def test_read_first_sheet_resolves_shared_strings_and_reordered_sheets():
    parts = {
        "xl/workbook.xml": '<workbook xmlns="m" xmlns:r="r"><sheets><sheet r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<all><link Id="a" Target="other.xml"/><link Id="b" Target="/xl/s2.xml"/></all>',
        "xl/sharedStrings.xml": '<sst xmlns="m"><si><t>plain</t></si><si><r><t>bo</t></r><r><t>ld</t></r></si></sst>',
        "xl/s2.xml": '<worksheet xmlns="m"><row><c t="s"><v>1</v></c><c t="e"><v>#DIV/0!</v></c>'
        '<c r="AB1"><f>1+1</f><v>2</v></c></row></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    assert list(worksheet.read_first_sheet(buffer.getvalue())) == [{0: "bold", 27: "2"}]


@pytest.mark.parametrize("date_system", [1900, 1904])
def test_workbook_round_trip_preserves_dates_and_timestamps(
    spark, tmp_path, date_system
):
    timestamps = [
        datetime(1905, 1, 1),
        datetime(2021, 3, 14, 2, 30, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
    ]
    df = create_dataframe(
        spark,
        [(ts and ts.date(), ts, 44000) for ts in timestamps],
        "a date, b timestamp_ntz, date int",
    )
    write_workbooks(df, f"{tmp_path}/log", date_system=date_system)
    assert rows_of(read_workbooks(spark, f"{tmp_path}/log", df.schema)) == rows_of(df)


def test_date_cells_are_detected_by_number_format():
    codes = [
        "d/m/yy",
        "0.0 &quot;days&quot;",
        "[Red]0.00",
        "[h]:mm",
        "[$-409]mmm yyyy",
        "General",
    ]
    formats = "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode="{code}"/>'
        for n, code in enumerate(codes)
    )
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in [*range(164, 170), 2, 22])
    stylesheet = ElementTree.fromstring(
        f"<s><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></s>"
    )
    assert date_cells.find_date_styles(stylesheet) == {"0", "4", "7"}
    iso_dates = [
        date_cells.serial_to_iso(*cell)
        for cell in [(1, 1900), (36526.5, 1900), (35064, 1904)]
    ]
    assert iso_dates == ["1900-01-01", "2000-01-01 12:00:00", "2000-01-01"]


def test_hadoop_uri_schemes_are_converted_or_rejected():
    assert to_arrow_uri("s3a://example/rates") == "s3://example/rates"
    with pytest.raises(ValueError, match="cannot be written to ftp"):
        to_arrow_uri("ftp://example/rates")


def test_large_multiline_csv_is_repartitioned_after_scan(
    spark, tmp_path, monkeypatch, caplog
):
    (tmp_path / "notes.csv").write_text(
        "id,note\n" + "".join(f'{n},"two\nlines"\n' for n in range(400))
    )
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_files, "_BYTES_PER_TASK", 1000)
    df = read_csv_text(spark, f"{tmp_path}/notes.csv")
    assert (
        df.count() == 400
        and largest_task_share(df) < 0.3
        and "span lines" in caplog.text
    )


def test_training_table_supports_warehouse_source(spark, tiny_dir):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = "jdbc:derby:memory:sales"
    df = Sources.from_folder(spark, tiny_dir).applications
    df.toDF(*map(str.upper, df.columns)).write.jdbc(f"{url};create=true", "applied")
    source = {
        "url": url,
        "table": "applied",
        "split_by": "application_id",
        "connections": 2,
    }
    settings = Settings(
        warehouse_tables={"applications": source},
        table_paths={"applications": "none.parquet"},
    )
    assert rows_of(training_table(spark, tiny_dir, settings)) == rows_of(
        training_table(spark, tiny_dir)
    )
    with pytest.raises(ValueError, match="leads lacks the columns"):
        Sources.from_folder(
            spark, tiny_dir, Settings(warehouse_tables={"leads": source})
        ).open("leads")


def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(spark):
    # Use an in-memory Derby database in the test JVM as the warehouse.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = "jdbc:derby:memory:warehouse"
    calls_df = create_dataframe(
        spark,
        [(None, 1), (-(2**62), 2), (2**62, 3), (5, 4), (5, 4), (6, None)],
        "ID bigint, N int",
    )
    calls_df.write.jdbc(f"{url};create=true", "calls")
    loaded_df = Warehouse(url, connections=3).read(
        spark, "SELECT id, n FROM calls WHERE n IS NOT NULL", split_by="id"
    )
    assert (loaded_df.columns, loaded_df.rdd.getNumPartitions()) == (["id", "n"], 3)
    assert rows_of(loaded_df) == rows_of(calls_df.dropna(subset="N"))
    assert (
        Warehouse(url)
        .read(spark, "SELECT id FROM calls WHERE n < 0", split_by="id")
        .isEmpty()
    )


def test_warehouse_repr_omits_credentials():
    # This is a dummy password used only in this test.
    assert "swordfish" not in repr(
        Warehouse("jdbc:example:swordfish", {"password": "swordfish"})
    )


def test_conform_casts_columns_to_declared_types(spark):
    records = [(7.0, [["a", "1"]], 1.0), (math.nan, None, math.inf)]
    df = create_dataframe(spark, records, "ID double, s array<array<string>>, x double")
    conformed_df = conform(df, StructType.fromDDL("id bigint, s string"))
    assert conformed_df.dtypes == [("id", "bigint"), ("s", "string"), ("x", "double")]
    assert rows_of(conformed_df) == [(None, None, None), (7, '[["a","1"]]', 1.0)]


def test_missing_column_or_unknown_table_raises(spark, tiny_dir, tmp_path):
    Sources.from_folder(spark, tiny_dir).leads.drop("product").write.parquet(
        f"{tmp_path}/leads.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns product"):
        Sources.from_folder(spark, str(tmp_path)).open("leads")
    with pytest.raises(ValueError, match="Unknown input tables: leeds"):
        Sources.from_folder(
            spark, tiny_dir, Settings(table_paths={"leeds": "leads.csv"})
        )


@pytest.mark.parametrize("amount", ['"$1,234.50"', "1234.5"])
def test_label_table_reads_spreadsheet_csv_export(spark, tmp_path, amount):
    header = "Row_No,application_id,policy_id,medicare_number,model_predicted_duration,LTV calculated"
    (tmp_path / "labels.csv").write_bytes(
        f"{header}\r\n1,10,,007,NaN,{amount}\r\n".encode("utf-8-sig")
    )
    labels_df = label_table(
        spark, "unused", Settings(table_paths={"ltv_labels": f"{tmp_path}/labels.csv"})
    )
    assert rows_of(labels_df) == [(1, 10, None, "007", None, 1234.5)]
