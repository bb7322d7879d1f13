"""Tests for on-disk folders with edge-case file names. The files and corruption are synthetic."""

import gzip
import hashlib
import os
from functools import partial

import pytest

from crossgrain.jobs import incremental, ingest
from crossgrain.sources.deliveries import FolderDelivery
from crossgrain.sources.folders import TextFolder
from crossgrain.streaming import files
from crossgrain.streaming.runner import StreamOptions
from tests.helpers import collect_sorted, write_text_files


def make_rating_file_body(movie_id):
    return f"{movie_id}:\r\n1001,4,2021-01-01\r\n1002,5,2021-01-02"


BODIES = {
    "_a.txt": make_rating_file_body(1).encode(),
    ".b.txt": make_rating_file_body(2).encode(),
    "c.gz": make_rating_file_body(3).encode(),
    "d [1]*:%20é.txt": make_rating_file_body(4).encode(),
    "zipped.gz": gzip.compress(make_rating_file_body(5).encode(), mtime=0),
    "empty": b"",
}
RATINGS = [(user_id, movie_id) for user_id in (1001, 1002) for movie_id in (1, 2, 3, 4)]


def pairs(ratings_df):
    return collect_sorted(ratings_df.select("user_id", "movie_id"))


@pytest.fixture
def folder(tmp_path):
    path = write_text_files(tmp_path / "in", {"_old/e.txt": make_rating_file_body(6)})
    for name, body in BODIES.items():
        (tmp_path / "in" / name).write_bytes(body)
    return path


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_batch_and_streaming_loads_match(
    spark, folder, paths, monkeypatch, block_bytes
):
    delivery_factory = partial(FolderDelivery, block_bytes=block_bytes)
    for module in (ingest, files):
        monkeypatch.setattr(module, "open_delivery", delivery_factory)
    batch_df = ingest.load_files(spark, files=folder, **paths("output", "quarantine"))
    streamed_df = files.stream_files(
        spark, files=folder, output=paths("stream")["stream"]
    )
    assert pairs(batch_df) == pairs(streamed_df) == RATINGS


def test_audit_lists_every_file(spark, folder, paths):
    audit_df = ingest.audit_files(spark, files=folder, **paths("output"))
    non_ok_statuses = {
        "zipped.gz": "bad_header",
        "empty": "empty",
        "_old/e.txt": "subfolder",
    }
    assert (
        dict(audit_df["file_path", "status"].collect())
        == dict.fromkeys(BODIES, "ok") | non_ok_statuses
    )


def test_packed_folder_is_lossless_and_readable_by_other_jobs(
    spark, folder, paths, monkeypatch
):
    monkeypatch.setattr(ingest, "TextFolder", partial(TextFolder, block_bytes=7))
    (packed_path,) = paths("packed.parquet").values()
    for _ in range(2):
        manifest_df = ingest.pack_files(spark, files=folder, output=packed_path)
    assert collect_sorted(manifest_df) == sorted(
        (name, len(body), hashlib.sha256(body).hexdigest())
        for name, body in BODIES.items()
    )
    unpacked = dict.fromkeys(BODIES, b"")
    for name, _, content in collect_sorted(
        spark.read.parquet(packed_path)["file_path", "start", "content"]
    ):
        unpacked[name] += content
    assert unpacked == BODIES
    assert (
        pairs(
            ingest.load_files(spark, files=packed_path, **paths("output", "quarantine"))
        )
        == RATINGS
    )
    with pytest.raises(FileNotFoundError):
        ingest.pack_files(spark, files=f"{folder}/nowhere", output=packed_path)


def test_loads_late_arriving_files_without_rereading_others(
    spark, tmp_path, paths, monkeypatch
):
    opened_files = []
    original_blocks = TextFolder.blocks

    def spy_on_blocks(self, listed):
        opened_files.append({row.file_path for row in listed.collect()})
        return original_blocks(self, listed)

    monkeypatch.setattr(TextFolder, "blocks", spy_on_blocks)
    for arrival_days in ({"a": 1, "b": 2, "c": 3}, {"late first": 1, "late last": 3}):
        input_dir = write_text_files(
            tmp_path / "in", dict.fromkeys(arrival_days, make_rating_file_body(1))
        )
        for name, day in arrival_days.items():
            os.utime(f"{input_dir}/{name}", (0, day * 86_400))
        output_paths = paths("output", "quarantine", "ledger")
        history_df = incremental.load_new_files(spark, files=input_dir, **output_paths)
    assert opened_files == [{"a", "b", "c"}, {"late first", "late last"}]
    assert [
        row[1] for row in collect_sorted(history_df["load_date", "total_rows"])
    ] == [4, 6, 10]


def test_stream_polls_for_new_files_after_each_interval(
    spark, folder, tmp_path, monkeypatch
):
    sleep_calls = []

    class FakeClock:
        @staticmethod
        def sleep(seconds):
            sleep_calls.append(seconds)
            if len(sleep_calls) == 2:
                raise InterruptedError
            write_text_files(tmp_path / "in", {"_later": make_rating_file_body(9)})

    monkeypatch.setattr(files, "time", FakeClock)
    options = StreamOptions(files_per_batch=5, every="2 minutes")
    with pytest.raises(InterruptedError):
        files.stream_files(
            spark, files=folder, output=f"{tmp_path}/out", options=options
        )
    loaded_df = spark.read.parquet(f"{tmp_path}/out/ratings")
    assert sleep_calls == [120, 120] and pairs(loaded_df) == sorted(
        [*RATINGS, (1001, 9), (1002, 9)]
    )
