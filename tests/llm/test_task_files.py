"""All credentials, buckets and endpoints in these tests are fake, and no object store is contacted."""

import pickle

from pyarrow import fs

from caselake.llm.task_files import TaskFolder, s3_options

S3_SETTINGS = {
    "access.key": "made-up-id",
    "secret.key": "made-up-secret",
    "session.token": "",
    "endpoint.region": "eu-west-1",
    "bucket.corpus.endpoint": "store.example:9000",
    "bucket.corpus.endpoint.region": "eu-north-1",
    "bucket.corpus.connection.ssl.enabled": "false",
}
CREDENTIALS = {"access_key": "made-up-id", "secret_key": "made-up-secret"}


def test_per_bucket_settings_override_global_settings():
    assert s3_options(S3_SETTINGS, "other") == CREDENTIALS | {
        "region": "eu-west-1",
        "scheme": "https",
    }
    bucket_options = {
        "endpoint_override": "store.example:9000",
        "region": "eu-north-1",
        "scheme": "http",
    }
    assert s3_options(S3_SETTINGS, "corpus") == CREDENTIALS | bucket_options


def test_pickled_task_folder_keeps_s3_options_and_hides_credentials():
    folder = pickle.loads(
        pickle.dumps(
            TaskFolder("s3a://corpus/100% tokens", s3_options(S3_SETTINGS, "corpus"))
        )
    )
    filesystem, path = folder.connect()
    assert filesystem == fs.S3FileSystem(
        **CREDENTIALS,
        endpoint_override="store.example:9000",
        region="eu-north-1",
        scheme="http",
    )
    assert path == "corpus/100% tokens"
    assert "made-up" not in repr(folder)


def test_task_folder_reads_file_written_by_driver(folder):
    special_chars_dir = folder / "a 100% [odd] name?#"
    (special_chars_dir / "note").create("content")
    filesystem, path = TaskFolder.of(special_chars_dir).connect()
    assert filesystem.open_input_file(f"{path}/note").read() == b"content"
    assert s3_options(folder.settings("fs.s3a."), "corpus")["scheme"] == "https"
