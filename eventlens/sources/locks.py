"""One writer at a time on shared storage, by lock files with an owner and an expiry.

A lock is a folder of numbered claims. The highest claim holds the lock while its owner keeps
renewing it; a claim that wasn't renewed for the expiry time belongs to a crashed job, and the next
writer simply makes a higher one. Only the creation of a file has to be atomic.
"""

from __future__ import annotations

import os
import socket
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Seconds after which a claim that its owner no longer renews is void.
EXPIRY = 300

_claiming = threading.Lock()
_held = threading.local()


@contextmanager
def only_one(spark: SparkSession, folder: str, wait: float = 0, expiry: float = EXPIRY) -> Iterator[bool]:
    """Holds the lock kept in a folder; yields False if an outer step of the same thread holds it already.

    Raises RuntimeError, naming the owner, if another job still holds it after `wait` seconds.
    """
    mine = _held.__dict__.setdefault("folders", set())
    if folder in mine:
        yield False
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    claim = _claim(fs, jvm, path, time.time() + wait, expiry)
    ended = threading.Event()
    keeper = threading.Thread(target=_renew, args=(fs, claim, ended, expiry / 4), daemon=True)
    keeper.start()
    mine.add(folder)
    try:
        yield True
    finally:
        mine.remove(folder)
        ended.set()
        keeper.join()
        fs.delete(claim, False)


def _owner() -> bytes:
    return f"{socket.gethostname()}, process {os.getpid()}".encode()


def _write(fs, claim, overwrite: bool) -> None:
    out = fs.create(claim, overwrite)
    out.write(_owner())
    out.close()


def _claim(fs, jvm, folder, deadline: float, expiry: float):
    """A claim of our own, once no other one is in force."""
    while True:
        with _claiming:
            found = {int(s.getPath().getName()): s for s in (fs.listStatus(folder) if fs.exists(folder) else [])
                     if s.getPath().getName().isdigit()}
            last = max(found, default=0)
            if not last or time.time() - found[last].getModificationTime() / 1000 > expiry:
                claim = jvm.org.apache.hadoop.fs.Path(folder, str(last + 1))
                if fs.createNewFile(claim):
                    _write(fs, claim, True)
                    return claim
        if time.time() > deadline:
            raise RuntimeError(f"another job is writing: its claim {last} in {folder} is still in force")
        time.sleep(0.2)


def _renew(fs, claim, ended: threading.Event, pause: float) -> None:
    while not ended.wait(pause):
        _write(fs, claim, True)
