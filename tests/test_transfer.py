"""Files arrive byte for byte; damaged and missing ones are found and sent again."""

import os
from pathlib import Path

import pytest

from crossload.operators.write import CopyError
from crossload.sources.transfer import send_file, send_files


@pytest.fixture
def folders(wh) -> tuple[Path, Path, str]:
    old, new = Path(wh.base, "eu", "staging"), Path(wh.base, "us", "staging")
    (old / "deep er").mkdir(parents=True)
    (old / "empty").write_bytes(b"")
    (old / "large").write_bytes(os.urandom(20 << 20))
    (old / "deep er" / "a%20b=c.csv").write_bytes(b"\xff\x00\r\n")
    (old / "_SUCCESS").write_bytes(b"x")
    return old, new, f"{wh.base}/manifest"


def contents(folder: Path) -> dict[str, bytes]:
    return {str(f.relative_to(folder)): f.read_bytes() for f in folder.rglob("*") if f.is_file() and not f.name.endswith(".crc")}


def test_files_arrive_whole_and_only_once(spark, folders):
    old, new, manifest = folders
    before = contents(old)

    def unreliable(source: str, target: str, attempt: int) -> None:
        if attempt == 1 and source.endswith("empty"):
            return
        send_file(source, target)
        if attempt == 1 and source.endswith("large"):
            with open(target, "r+b") as f:  # deliberately damaged, made up for this test
                f.seek(-1, 2)
                last = f.read(1)
                f.seek(-1, 2)
                f.write(bytes([last[0] ^ 1]))

    sent = send_files(spark, str(old), str(new), manifest, send=unreliable)
    assert {r.file_name: r.n_tries for r in sent.collect()} == {"empty": 2, "large": 2, "deep er/a%20b=c.csv": 1, "_SUCCESS": 1}
    assert contents(new) == contents(old) == before

    def refuse(*_) -> None:
        raise AssertionError("nothing is left to send")

    again = send_files(spark, str(old), f"file:{new}", f"{manifest}2", send=refuse)
    assert {r.n_tries for r in again.collect()} == {0}
    (new / "_SUCCESS").write_bytes(b"y")
    (new / "other").write_bytes(b"stays")
    third = send_files(spark, str(old), str(new), f"{manifest}3")
    assert {r.file_name for r in third.collect() if r.n_tries} == {"_SUCCESS"}
    assert contents(new) == before | {"other": b"stays"}


def test_files_that_never_arrive_are_named(spark, folders):
    old, new, manifest = folders
    with pytest.raises(CopyError, match="4 files did not arrive"):
        send_files(spark, str(old), str(new), manifest, most_tries=2, send=lambda *_: None)


def test_an_empty_folder(spark, wh):
    Path(wh.base, "none").mkdir(parents=True)
    assert send_files(spark, f"{wh.base}/none", f"{wh.base}/to", f"{wh.base}/m").collect() == []
