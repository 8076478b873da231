"""Packed files come back as they were."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest

from kopek.jobs.file_packing import run_file_packing
from kopek.jobs.file_unpacking import run_file_unpacking

FILES = {
    "plain.txt": b"one\ntwo",
    "a b+c%20=d.txt": "﻿ё\r\n\rx\n".encode(),
    "empty.txt": b"",
    "folder.txt/inner.gz": b"not compressed",
    "broken.txt": b"a\xff\xfeb",
}


def test_round_trip(spark, scratch_dir):
    source, target = Path(scratch_dir, "from/in=dir"), Path(scratch_dir, "to")
    for name, body in FILES.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(body)
    packed, checksums = scratch_dir + "/packed", scratch_dir + "/checksums"
    run_file_packing(spark, input_path=str(source), mask="*.txt", output_path=packed)
    for _ in range(2):  # the second run writes the same files
        run_file_unpacking(
            spark, packed_path=packed, source_path=str(source.parent), output_path=str(target), checksums_path=checksums
        )
    expected = {f"in=dir/{name}": body.decode(errors="replace").encode() for name, body in FILES.items()}
    assert {str(f.relative_to(target)): f.read_bytes() for f in target.rglob("*") if f.is_file() and f.suffix != ".crc"} == expected
    listed = {row.path: (row["size"], row.sha256) for row in spark.read.parquet(checksums).collect()}
    assert listed == {name: (len(body), hashlib.sha256(body).hexdigest()) for name, body in expected.items()}


def test_nothing_is_written_outside_the_target(spark, scratch_dir):
    """Made-up names that lie elsewhere, or lead there."""
    for n, name in enumerate(["file:/other/x.txt", f"file:{scratch_dir}/from/../../x.txt"]):
        packed = f"{scratch_dir}/packed{n}"
        spark.createDataFrame([(name, "x")], "filename string, content string").write.parquet(packed)
        with pytest.raises(Exception, match="does not lie below"):
            run_file_unpacking(
                spark,
                packed_path=packed,
                source_path=scratch_dir + "/from",
                output_path=scratch_dir + "/to",
                checksums_path=scratch_dir + "/checksums",
            )
    with pytest.raises(ValueError, match="packed_path, checksums_path"):
        run_file_unpacking(spark, packed_path="", source_path="a", output_path="b", checksums_path=None)
