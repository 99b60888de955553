"""Stage outputs that later runs and sessions reuse.

Beside each output lies a manifest: the input files with their lengths and modification times, all
parameters, and a digest of this package's code. An output is reused only if its manifest is what a run would write now, so
a table that was rewritten in place, another parameter or another version of the code leads to a new one. The manifest is written last; an attempt that
stopped early has none and is never used. Each attempt has a folder of its own, so nothing is overwritten.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from tessera.session import store_dir

MANIFEST = "manifest.json"


@lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of the package's modules, as outputs of other code may differ in form or content."""
    package = Path(__file__).parent.parent
    return hashlib.sha256(b"".join(path.read_bytes() for path in sorted(package.rglob("*.py")))).hexdigest()


def file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def input_files(spark: SparkSession, paths: Sequence[str]) -> list[list]:
    """``[path, bytes, modification time]`` of every file below the paths, in order of their names."""
    found = []
    for path in paths:
        fs, root = file_system(spark, path)
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            found.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
    return sorted(found)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, at = file_system(spark, path)
    if not fs.exists(at):
        return None
    stream = fs.open(at)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write under another name first, so that a reader never finds half a file."""
    fs, part = file_system(spark, f"{path}.part")
    stream = fs.create(part, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(part, file_system(spark, path)[1]):
        raise OSError(f"could not write {path}")


def reuse_or_build(spark: SparkSession, stage: str, inputs: Sequence[str], params: dict, build: Callable[[str], None]) -> str:
    """The folder with the output of ``stage`` for these input paths and parameters; ``build(folder)`` makes it if there is none."""
    manifest = json.dumps({"inputs": input_files(spark, inputs), "params": params, "code": code_digest()}, sort_keys=True)
    root = os.path.join(store_dir(spark), stage)
    fs, at = file_system(spark, root)
    attempts = sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []
    for attempt in attempts:
        if read_text(spark, os.path.join(root, attempt, MANIFEST)) == manifest:
            return os.path.join(root, attempt)
    folder = os.path.join(root, uuid.uuid4().hex[:12])
    build(folder)
    write_text(spark, os.path.join(folder, MANIFEST), manifest)
    return folder
