import hashlib
import os
from datetime import UTC, datetime

import pytest

from caselake.sources.content_tags import list_files_with_etags
from caselake.sources.listing import iter_batches, list_files
from caselake.storage import scratch
from tests.builders import write_files
from tests.compare import assert_rows

FILES = {
    "call logs/día [1].CSV": "é\n" * 10,
    "call logs/deep/100%+.gz": "not compressed\n",
    "top": "x",
    "_late/.marked {1} 5%.json": "\ufeff[1,2,3]",
    "_returns": "a\r\rb\r\n\n",
    "upload._COPYING_": "no separator",
    "empty": "",
}


@pytest.mark.parametrize("in_memory", [5, 2**20], ids=["streamed", "in memory"])
def test_listing_returns_unescaped_keys_sizes_etags_and_utc_mtimes(
    tmp_path, folder, in_memory
):
    write_files(tmp_path, FILES)
    modified_at = datetime(2024, 3, 10, 2, 30)
    for key in FILES:
        os.utime(tmp_path / key, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    expected = [
        (key, len(text.encode()), hashlib.md5(text.encode()).hexdigest(), modified_at)
        for key, text in FILES.items()
    ]
    assert_rows(list_files_with_etags(folder, in_memory=in_memory), expected)


def test_missing_prefix_returns_no_files(tmp_path, folder):
    write_files(tmp_path, FILES)
    assert list_files(folder, ["absent/", "call logs/"]).count() == 2
    assert list_files_with_etags(folder / "absent").count() == 0


def test_listing_supports_partial_name_prefixes_and_pagination(
    tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(scratch, "ROWS_PER_PAGE", 2)
    write_files(tmp_path, dict.fromkeys(["a/b/1", "a/b_trial/2", "a/b3", "a/c"], "x"))
    assert_rows(
        list_files(folder, ["a/b"]).select("file_key"),
        [("a/b/1",), ("a/b_trial/2",), ("a/b3",)],
    )


def test_iter_batches_yields_each_row_once(spark):
    batches = list(iter_batches(spark.range(0, 7, 1, 2), 3))
    assert [[row.id for row in batch] for batch in batches] == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]
