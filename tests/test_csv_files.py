import csv
import io
import random

import pytest

from caselake.sources.csv_files import read_csv, split_fields_sql
from caselake.sources.literals import create_literal_df
from tests.builders import write_and_list_files
from tests.compare import assert_rows

EDGE_CASE_FIELDS = [
    "007",
    " x ",
    "é",
    "a,b",
    'say "hi"',
    '"',
    "\\",
    "#",
    "one\ntwo",
    "one\r\ntwo",
    "\n\n",
    "long\n" * 80,
]


def to_csv(records, line_ending="\n") -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    return buffer.getvalue()


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    files = write_and_list_files(
        spark,
        tmp_path,
        {
            "in [a]/1+1.csv": "Call ID,Agent\n007,NA\nshort\n",
            "2%20.csv": "\ufeffextra,AGENT,call id,Call ID,\r\nx,a,1,second,y,surplus\r\n",
            "header only.csv": "Call ID\n",
        },
    )
    assert_rows(
        read_csv(spark, files, ["callid", "agent", "absent"], keep_extra=False),
        [
            ("in [a]/1+1.csv", "007", None, None),
            ("in [a]/1+1.csv", "short", None, None),
            ("2%20.csv", "1", "a", None),
        ],
    )
    extra_columns_df = (
        read_csv(spark, files)
        .filter("callid = '1'")
        .select("extra", "callid_3", "unnamed_4")
    )
    assert_rows(extra_columns_df, [("x", "second", "y")])


def test_only_null_tokens_are_read_as_null(spark, tmp_path):
    files = write_and_list_files(
        spark, tmp_path, {"f": 'a,b\n1,\n2,""\n3,N/A\n4,NULL\n5,NaN\n6,null\n7, \n'}
    )
    assert_rows(
        read_csv(spark, files).filter("b IS NOT NULL"),
        [("f", "6", "null"), ("f", "7", " ")],
    )


def test_reads_wide_multiline_header(spark, tmp_path):
    header = ["first\nname", *(f"column{i}" for i in range(300))]
    files = write_and_list_files(
        spark, tmp_path, {"f": "\n" + to_csv([header, range(301)])}
    )
    assert_rows(
        read_csv(spark, files, ["first\nname", "column299"], keep_extra=False),
        [("f", "0", "300")],
    )


def test_large_batch_respects_per_file_column_order(spark, tmp_path):
    contents = {
        f"_{i}": f"a,b\n{i},x\n" if i % 2 else f"b,a\nx,{i}\n" for i in range(40)
    }
    expected = [(f"_{i}", str(i), "x") for i in range(40)]
    assert_rows(
        read_csv(spark, write_and_list_files(spark, tmp_path, contents), ["a", "b"]),
        expected,
    )


def test_empty_file_list_returns_no_rows(spark):
    assert_rows(read_csv(spark, [], ["a"]), [])


@pytest.mark.parametrize("split_above", [0, 2**30], ids=["split", "whole"])
def test_records_round_trip(spark, tmp_path, tiny_splits, split_above):
    rng = random.Random(1)
    tables = {
        "unix": ([rng.choices(EDGE_CASE_FIELDS, k=3) for _ in range(25)], "\n"),
        "windows": ([rng.choices(EDGE_CASE_FIELDS, k=3) for _ in range(25)], "\r\n"),
        "one line each": (
            [rng.choices(EDGE_CASE_FIELDS[:8], k=3) for _ in range(40)],
            "\r\n",
        ),
    }
    contents = {
        key: to_csv(["abc", *records, "abc"], line_ending)
        for key, (records, line_ending) in tables.items()
    }
    expected = [
        (key, *record)
        for key, (records, _) in tables.items()
        for record in [*records, "abc"]
    ]
    files = write_and_list_files(spark, tmp_path, contents)
    assert_rows(
        read_csv(spark, files, split_above=split_above, block_bytes=40), expected
    )


@pytest.mark.parametrize("split_above", [0, 2**30], ids=["split", "whole"])
def test_handles_mixed_line_endings(spark, tmp_path, split_above):
    contents = {
        "windows first": 'a,b\r\n1,x\n2,"y"\r\n\r\n3,NA\r\n4\r\n5,""\r\n',
        "unix first": 'a,b\n1,x\r\n2,"y"\n\n3,NA\r\n4\n5,',
        "blank start": "\r\na,b\r\n1,x\r\n2,y\r\n3\r\n4\r\n5\r\n",
        "returns only": "a,b\r1,x\r2,y\r3\r4\r5\r",
    }
    records = [("1", "x"), ("2", "y"), ("3", None), ("4", None), ("5", None)]
    result_df = read_csv(
        spark, write_and_list_files(spark, tmp_path, contents), split_above=split_above
    )
    assert_rows(result_df, [(key, *record) for key in contents for record in records])


@pytest.mark.parametrize("split_above", [0, 2**30], ids=["split", "whole"])
def test_split_and_whole_file_reads_return_same_rows(spark, tmp_path, split_above):
    cases = {
        "quoted return": ('a,b\n1,"x\r"\n', [("1", "x\r")]),
        "return first": ('a,b\n"\r",y\n', [("\r", "y")]),
        "spaces": ("a,b\n   \n1,x\n", [("   ", None), ("1", "x")]),
        "mixed ends": (
            "\r\na,b\r\n1,x\n2,y\n3,z\r\n",
            [("1", "x"), ("2", "y"), ("3", "z")],
        ),
        "stray and spanning": (
            '\ufeffa,b\n5" disk,"x\ny"\n"q"r,s"',
            [('5" disk', "x\ny"), ("qr", 's"')],
        ),
        "spanning returns": ('a,b\r"x\ry",1\r2,z', [("x\ry", "1"), ("2", "z")]),
        "never closed": ('a,b\n1,"x\n2,y\n', [("1", "x\n2,y\n")]),
        "empty": ("", []),
    }
    files = write_and_list_files(
        spark, tmp_path, {key: text for key, (text, _) in cases.items()}
    )
    expected = [
        (key, *record) for key, (_, records) in cases.items() for record in records
    ]
    assert_rows(
        read_csv(spark, files, split_above=split_above, block_bytes=1), expected
    )


def test_reads_very_long_header(spark, tmp_path):
    files = write_and_list_files(
        spark, tmp_path, {"f": f"{'x' * 200 * 2**10},Call ID\n,7\n"}
    )
    assert_rows(read_csv(spark, files, ["callid"], keep_extra=False), [("f", "7")])


def test_unescaped_quotes_do_not_merge_lines_in_split_read(
    spark, tmp_path, tiny_splits
):
    files = write_and_list_files(
        spark, tmp_path, {"f": 'a,b\n1,5" disk\n2,plain\n3,8" disk\n'}
    )
    assert_rows(
        read_csv(spark, files, split_above=0).select("b"),
        [('5" disk',), ("plain",), ('8" disk',)],
    )


def test_split_fields_sql_matches_csv_module(spark):
    records = [EDGE_CASE_FIELDS, ["", "", ""], ['"' * 5_000, "z"]]
    text_df = create_literal_df(
        spark, [(to_csv([record], "\r\n")[:-1],) for record in records], "text string"
    )
    assert_rows(
        text_df.selectExpr(split_fields_sql("text")), [(record,) for record in records]
    )
