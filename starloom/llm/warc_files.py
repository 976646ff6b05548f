"""WARC files of web pages: one gzip member a record, listed by an index of byte ranges."""

from __future__ import annotations

import gzip
import uuid

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.shared_files import open_folder
from starloom.session import cut_lineage

INDEX_SCHEMA = "file string, record long, page_id long, offset long, size long"


def page_record(page_id: int, url: str | None, html: str | None, date: str) -> bytes:
    """A WARC 1.1 resource record; line breaks in the URL are percent-encoded, null counts as empty."""
    body = (html or "").encode("utf-8", "surrogatepass")
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", "WARC-Type: resource", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target}')}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", "Content-Type: text/html", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of one compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page into files below ``folder``, one a task, and return the index of their records.

    ``pages`` has page_id, url and html. The index has the columns of
    ``INDEX_SCHEMA``; records count from 0 in each file. It lists only files of
    finished tasks.
    """

    def write(batches):
        target = open_folder(folder)
        name, offset, record = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0, 0
        with target.open_output_stream(name, compression=None) as out:
            for batch in batches:
                rows = []
                for p in batch.itertuples(index=False):
                    data = gzip.compress(page_record(p.page_id, p.url, p.html, date), 6, mtime=0)
                    out.write(data)
                    rows.append((name, record, p.page_id, offset, len(data)))
                    offset, record = offset + len(data), record + 1
                yield pd.DataFrame(rows, columns=["file", "record", "page_id", "offset", "size"])

    return cut_lineage(pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(write, INDEX_SCHEMA))
