"""Records of delimited files whose quoted fields may span lines.

A record keeps the file it comes from and the line it starts on. Large files are
read in blocks, wherever a block happens to end:

1. Spark reads the files as lines. Tasks pack them into chunks of bounded size, each with
   its number of lines and whether it leaves a quote open.
2. Running sums over the blocks of a file, one small row each, tell on which line a block starts
   and whether it starts within a quoted field.
3. Each chunk is then parsed on its own. A record that runs over the end of a block is put
   together from its pieces.

The chunks are written to the checkpoint folder in between, since Spark may cut the files
differently when it reads them again.

Rules: a line ends with a line feed, within quotes too. A record ends with a line feed
outside quotes; a carriage return before it is removed. A field with a separator, quote or line
break must be quoted, its quotes doubled. Empty fields are NULL, and empty lines are no
records. A quote that is never closed takes the rest of its file into one field.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesift.session import materialize

#: Characters after which a chunk ends, at the next line that leaves no quote open.
CHUNK_CHARS = 1_000_000


def _pack(root: str):
    """A ``mapInArrow`` function from lines to the chunks of each block of a file."""
    names = ["file", "block", "first", "n_lines", "odd", "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, lines, size, quotes, before = None, [], 0, 0, 0

        def chunk() -> pa.RecordBatch:
            file = unquote(at[0]).split(root, 1)[-1].lstrip("/")
            row = [file, at[1], before, len(lines), quotes % 2 == 1, "\n".join(lines)]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names)

        for batch in batches:
            for *here, line in zip(*(column.to_pylist() for column in batch.columns)):
                if here != at:
                    if lines:
                        yield chunk()
                    at, lines, size, quotes, before = here, [], 0, 0, 0
                lines.append(line)
                size += len(line) + 1
                quotes += line.count('"')
                if size >= CHUNK_CHARS and quotes % 2 == 0:
                    yield chunk()
                    before += len(lines)
                    lines, size = [], 0
        if lines:
            yield chunk()

    return pack


def split_record(text: str, sep: str = "\t") -> list[str | None]:
    """The unquoted fields of one record; empty ones are None."""
    text = text.removesuffix("\r")
    if '"' not in text:
        return [field or None for field in text.split(sep)]
    fields, parts, quotes = [], [], 0
    for part in text.split(sep):
        parts.append(part)
        quotes += part.count('"')
        if quotes % 2 == 0:
            fields.append(sep.join(parts))
            parts = []
    if parts:
        fields.append(sep.join(parts))
    return [(f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f) or None for f in fields]


def _records(text: str, inside: bool) -> Iterator[tuple[int, str, bool, bool]]:
    """``(line, text, continues, unfinished)`` of the records in a chunk, lines counted from 0.
    With ``inside`` the chunk starts within a quoted field of an earlier record."""
    begin, record, quoted, continues = 0, [], inside, inside
    for i, line in enumerate(text.split("\n")):
        record.append(line)
        quoted ^= line.count('"') % 2 == 1
        if not quoted:
            yield begin, "\n".join(record), continues, False
            begin, record, continues = i + 1, [], False
    if record:
        yield begin, "\n".join(record), continues, True


def _parse(sep: str):
    """A ``mapInArrow`` function from chunks to records, and to pieces of those that a
    block cuts."""
    schema = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("fields", pa.list_(pa.string())),
                        ("piece", pa.string()), ("continues", pa.bool_())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, first, inside, text = (column[i].as_py() for column in batch.columns)
                lines, fields, pieces, later = [], [], [], []
                for line, record, continues, unfinished in _records(text, inside):
                    cut = continues or unfinished
                    if cut or record not in ("", "\r"):
                        lines.append(first + line + 1)
                        fields.append(None if cut else split_record(record, sep))
                        pieces.append(record if cut else None)
                        later.append(continues)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip([[file] * len(lines), lines, fields, pieces, later], schema.types)],
                    schema=schema)

    return parse


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block, first, inside, text)``: the chunks of all files, with the number of
    lines before each and whether it starts within a quoted field."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath()
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
             .select("_metadata.file_path", "_metadata.file_block_start", F.make_valid_utf8("value").alias("line")))
    chunks = materialize(lines.mapInArrow(
        _pack(root), "file string, block long, first long, n_lines long, odd boolean, text string"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (chunks.groupBy("file", "block")
              .agg(F.sum("n_lines").alias("n_lines"), F.count_if("odd").alias("odd"))
              .select("file", "block", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("before"),
                      (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1).alias("inside")))
    return chunks.join(blocks, ["file", "block"]).select(
        "file", "block", (F.col("first") + F.col("before")).alias("first"), "inside", "text")


def _fields(chunks: DataFrame, sep: str) -> DataFrame:
    """``(file, line_no, fields)`` of every record in ``chunks``."""
    parsed = chunks.select("file", "first", "inside", "text").mapInArrow(
        _parse(sep), "file string, line_no long, fields array<string>, piece string, continues boolean")
    # A block has at most two pieces, or two a chunk if it starts within quotes.
    in_order = Window.partitionBy("file").orderBy("line_no", F.desc("continues"))
    pieces = (parsed.filter("piece IS NOT NULL")
              .withColumn("record", F.sum((~F.col("continues")).cast("long")).over(in_order)))
    split = F.udf(lambda text: split_record(text, sep), "array<string>")
    joined = (pieces.groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "piece"))).alias("p"))
              .select("file", F.col("p")[0]["line_no"].alias("line_no"),
                      split(F.array_join(F.transform("p", lambda p: p["piece"]), "\n")).alias("fields")))
    return parsed.filter("piece IS NULL").select("file", "line_no", "fields").unionByName(joined)


def read_records(spark: SparkSession, path: str, sep: str = "\t", header: bool = True) -> DataFrame:
    """``(file, line_no, ..)``: one row per record of the delimited UTF-8 files under ``path``.

    ``file`` is relative to ``path``, and ``line_no`` counts from 1. With ``header`` the first line
    of a file is its header and no row, and the fields, as text, are named by the header of the first
    file; later repeats of it are rows. Missing fields are NULL and surplus ones left out. Without
    ``header`` the third column is ``fields``, an array.
    """
    chunks = _chunks(spark, path)
    records = _fields(chunks, sep)
    if not header:
        return records
    first = _fields(chunks.filter("first = 0 AND NOT inside"), sep).filter("line_no = 1").orderBy("file").first()
    if first is None:
        raise ValueError(f"no header line under {path}")
    return records.filter("line_no > 1").select(
        "file", "line_no", *[F.get("fields", i).alias(name) for i, name in enumerate(first["fields"])])
