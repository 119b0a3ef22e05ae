import json

import pytest

from caselake.operators.conform import ERROR_COLUMN
from caselake.sources.json_files import documents, read_json
from caselake.sources.listing import INPUT_COLUMN
from tests.builders import write_and_list_files
from tests.compare import assert_rows

RECORDS = [
    {"Post ID": f'{i} "]}}, [{{\\', "Agent": 1000 + i, "Likes": [{"by": "x"}]}
    for i in range(12)
]
RECORDS += [{"Post ID": None, "Agent": "007"}, {"Likes": 3}]
VALUES_BY_FIELD = {
    field: {
        str(i): record[field] for i, record in enumerate(RECORDS) if field in record
    }
    for field in RECORDS[0]
}
JSON_LINES = [json.dumps(record) for record in RECORDS]

VALID_JSON_CASES = {
    "one line": json.dumps(RECORDS),
    "record per line": "[" + ",\n".join(JSON_LINES) + "]\n",
    "indented": "\ufeff\n"
    + json.dumps(RECORDS, indent=2).replace("\n", "\r\n")
    + "\n\n",
    "leading commas": "[\n" + "\n,".join(JSON_LINES) + "\n]",
    "by field": json.dumps(VALUES_BY_FIELD),
    "by field, indented": json.dumps(VALUES_BY_FIELD, indent=1),
    "by field, name apart": json.dumps(VALUES_BY_FIELD).replace(
        '"Agent": ', '"Agent":\n'
    ),
}

# Synthetic documents that are deliberately malformed.
INVALID_JSON_CASES = {
    "cut in a string": "[" + ",\n".join(JSON_LINES)[:-8],
    "cut after a record": "[" + ",\n".join(JSON_LINES) + "\n",
    "cut by field": json.dumps(VALUES_BY_FIELD, indent=1)[:-1],
    "no commas": "[" + "\n".join(JSON_LINES) + "]",
    "trailing comma": "[" + ",\n".join(JSON_LINES) + ",\n]",
    "two documents": json.dumps(RECORDS) + "\n" + json.dumps(RECORDS),
    "trailing text": "[" + ",\n".join(JSON_LINES) + "]\njunk",
    "trailing field": json.dumps(RECORDS) + ', "more": 1',
    "trailing value": json.dumps(RECORDS) + ", []",
    "bad record": "[" + ",\n".join([*JSON_LINES, '{"Agent": oops}', *JSON_LINES]) + "]",
    "doubled comma": "[" + ",,".join(JSON_LINES) + "]",
    "leading comma": "[," + ",".join(JSON_LINES) + "]",
    "comma at the end": json.dumps(RECORDS) + ",",
    "comma after the cells": '{"Agent": {"0": 1,}}',
    "bad number": '[{"Agent": 01.5}]',
    "single quotes": "[{'Agent': 1}]",
    "not a table": "[1,\n2]",
    "text": "hello",
    "blank": " \n",
}


@pytest.fixture(
    params=[(0, 1), (0, 70), (2**30, 70)], ids=["at every comma", "split", "whole"]
)
def read(request, spark, tmp_path, tiny_splits):
    return lambda files: read_json(
        spark,
        write_and_list_files(spark, tmp_path, files),
        ["postid", "agent"],
        *request.param,
    )


def test_all_layouts_parse_to_same_rows(read):
    values = [
        (record.get("Post ID"), record.get("Agent") and str(record["Agent"]))
        for record in RECORDS
    ]
    result_df = read({**VALID_JSON_CASES, "no records": "[\n]", "no fields": "{}"})
    assert_rows(
        result_df,
        [(name, *value, None) for name in VALID_JSON_CASES for value in values],
    )


def test_numeric_literals_are_preserved_verbatim(read):
    numbers = [
        "12345678.0",
        "1001.10",
        "-0",
        "-0.50",
        "1E3",
        "123456789012345678901234567890",
    ]
    records_json = (
        "["
        + ",".join(
            f'{{"Post ID": "at: 1.50 \\": 2.0", "Agent":\n{number}}}'
            for number in numbers
        )
        + "]"
    )
    columns_json = (
        '{"Agent": {'
        + ",".join(f'"{index}":{number}' for index, number in enumerate(numbers))
        + "}}"
    )
    expected = [
        (text, number) for text in ('at: 1.50 ": 2.0', None) for number in numbers
    ]
    assert_rows(
        read({"records": records_json, "cells": columns_json}).select(
            "postid", "agent"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "document",
    [RECORDS * 20, {"Agent": dict(enumerate(range(2000)))}],
    ids=["records", "cells"],
)
def test_long_line_is_split_into_small_chunks_across_partitions(
    spark, tmp_path, tiny_splits, document
):
    text = json.dumps(document)
    chunks_df = documents(
        spark, write_and_list_files(spark, tmp_path, {"f": text}), text[0], 0, 200
    )
    sizes, partition_ids = zip(
        *chunks_df.selectExpr("length(value)", "spark_partition_id()").collect()
    )
    assert max(sizes) < 500 < len(text) / 30 and len(set(partition_ids)) > 5


def test_invalid_documents_are_flagged(read):
    flagged_df = read(
        {**INVALID_JSON_CASES, "sound": VALID_JSON_CASES["record per line"]}
    ).filter(f"`{ERROR_COLUMN}` IS NOT NULL")
    assert {row[INPUT_COLUMN] for row in flagged_df.collect()} == set(
        INVALID_JSON_CASES
    )
