"""Delimited files with quoted fields that span lines, cut into small blocks."""

import csv
import io
import os
import random
import tempfile

import pytest

from tablesift.sources import records


@pytest.fixture
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "700b")
    yield
    for n, v in zip(names, before):
        spark.conf.set(n, v)


def _write(path, rows, end):
    """Write ``rows`` and return ``(line, fields)`` as a plain reader tells them."""
    out, line, told = io.StringIO(), 1, []
    for row in rows:
        text = io.StringIO()
        csv.writer(text, delimiter="\t", lineterminator=end).writerow(row)
        told.append((line, [f or None for f in row]))
        line += text.getvalue().count("\n")
        out.write(text.getvalue())
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(out.getvalue())
    return told


@pytest.mark.parametrize("chunk", [100, 1_000_000])
def test_records_of_files_in_many_blocks(spark, small_blocks, monkeypatch, chunk):
    monkeypatch.setattr(records, "CHUNK_CHARS", chunk)
    rng, root, want = random.Random(chunk), tempfile.mkdtemp(prefix="records-") + "/a b+c", {}
    # Made-up fields: quotes, separators, both line ends, and one longer than several blocks.
    values = ["", "x", "é" * 9, 'say "hi"', '""', "tab\there", "two\nlines", "\n\n", "cr\r", "a\r\nb", " ", "1.5", '"\n"']
    for name, end in (("fy1/one.tsv", "\n"), ("fy2/two.tsv", "\r\n"), ("fy2/long.tsv", "\n")):
        rows = [["key", "first", "second"]] + [[str(i), rng.choice(values), rng.choice(values)] for i in range(400)]
        if "long" in name:
            rows[50][1] = 'a "long" field\n' * 300
        want |= {(name, line): fields for line, fields in _write(f"{root}/{name}", rows, end)}
    plain = records.read_records(spark, root, header=False).collect()
    assert len(plain) == len(want)
    assert {(r.file, r.line_no): r.fields for r in plain} == want
    named = records.read_records(spark, root)
    assert named.columns == ["file", "line_no", "key", "first", "second"]
    assert {(r[0], r[1]): list(r[2:]) for r in named.collect()} == {k: v for k, v in want.items() if k[1] > 1}


def test_short_lines_blank_lines_and_an_open_quote(spark):
    root = tempfile.mkdtemp(prefix="records-")
    with open(f"{root}/f.tsv", "w", newline="") as f:
        f.write('a\tb\n\n1\n2\t3\t4\r\n\r\n5\t"never closed\n6\t7')
    assert [tuple(r) for r in records.read_records(spark, root).orderBy("line_no").collect()] == [
        ("f.tsv", 3, "1", None), ("f.tsv", 4, "2", "3"), ("f.tsv", 6, "5", '"never closed\n6\t7')]
    os.makedirs(f"{root}/none")
    open(f"{root}/none/empty.tsv", "w").close()
    with pytest.raises(ValueError):
        records.read_records(spark, f"{root}/none")
