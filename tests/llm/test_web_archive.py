"""Archives of made-up pages: an exact round trip, and equal files for equal records."""

import gzip
import hashlib
import random
from base64 import b32encode

import pytest

from firmscope.llm.web_archive import read_archive, records_in, write_archive
from firmscope.session import work_path

DATE = "2020-01-01T00:00:00Z"
PAGES = "key long, url string, payload string, digest int, shard string"


def pages():
    rng = random.Random(31)
    bodies = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "", None, *("<p>" + "".join(rng.choices("abc \n<>é", k=rng.randint(1, 3000))) for _ in range(40))]
    rows = [(i * 3, rng.choice(["http://a.example/x y", None, f"http://b.example/{i}\n"]), rng.choice(bodies)) for i in range(300)]
    return [*rows, (9, "u", bodies[5]), (9, "u", bodies[5]), (None, "n", bodies[6]), (None, None, "only here"), (5000, "z", "x" * 400_000)]


def expected(rows, least=0):
    first = {}
    for key, _, payload in rows:
        if key is not None:
            first[payload or ""] = min(key, first.get(payload or "", key))
    out = []
    for key, _, payload in rows:
        data = (payload or "").encode()
        origin = first.get(payload or "")
        again = len(data) >= least and origin is not None and origin != key
        out.append((key, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", origin if again else None, None if again else payload or ""))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 1000])
def test_round_trip(spark, least):
    rows = pages()
    df = spark.createDataFrame([(*r, 1, "s") for r in rows], PAGES)
    folder = work_path(spark, "archive-test")
    manifest = write_archive(df, folder, DATE, least, shard_bytes=50_000, file_bytes=4_000)
    assert manifest.count() > 10
    got = read_archive(spark, folder).select("key", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, least)
    again = write_archive(df.repartition(5), work_path(spark, "archive-test"), DATE, least, shard_bytes=50_000, file_bytes=4_000)
    assert sorted(map(tuple, manifest.collect())) == sorted(map(tuple, again.collect()))


def test_empty_and_damaged_archives(spark):
    empty = spark.createDataFrame([], PAGES)
    folder = work_path(spark, "archive-test")
    assert write_archive(empty, folder, DATE).count() == 0 and read_archive(spark, folder).count() == 0
    folder = work_path(spark, "archive-test")
    row = write_archive(spark.createDataFrame([(1, "u", "text", 1, "s")], PAGES), folder, DATE).first()
    path = f"{folder.removeprefix('file:')}/{row['file']}"
    with gzip.open(path) as stream:
        data = stream.read()
    assert len(list(records_in(gzip.open(path)))) == 1 and data.startswith(b"WARC/1.1\r\n") and data.endswith(b"text\r\n\r\n")
    with gzip.open(path, "wb") as stream:
        stream.write(data.replace(b"text\r", b"tent\r"))
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, folder).collect()
