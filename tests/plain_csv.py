"""A simple, slow, character-by-character feed parser used as the reference implementation for the jobs."""

import gzip
import re
import zlib

from lodgewatch.schemas import FEED_COLUMNS
from tests.tables import Record


def split_records(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text and return its records and whether it ends inside an unclosed quoted field."""
    records, fields, value = [], [], ""
    pos, in_quotes, field_started = 0, False, False
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        token = lookahead if lookahead == ('""' if in_quotes else "\r\n") else text[pos]
        pos += len(token)
        if in_quotes:
            in_quotes = token != '"'
            value += token[0] if in_quotes else ""
        elif token in (",", "\n", "\r\n"):
            if token == "," or fields or field_started:
                fields.append(value)
            if token != "," and fields:
                records.append(fields)
                fields = []
            value, field_started = "", False
        else:
            in_quotes = token == '"' and not field_started
            value += "" if in_quotes else token
            field_started = True
    if fields or field_started:
        records.append([*fields, value])
    return records, in_quotes


def read_text(file: Record) -> str:
    """Decode a feed file's content, decompressing it first if the URL indicates gzip."""
    content = (
        gzip.decompress(file["content"])
        if re.search(r"/\w.*gz", file["url"])
        else file["content"]
    )
    return content.decode("utf-8-sig")


def read_file(file: Record) -> tuple[str, list[Record]]:
    """Validate a feed file and return its outcome and records. Records are empty unless the outcome is 'ok'."""
    if file["status_code"] != 200:
        return "http_error", []
    if not file["content"]:
        return "empty", []
    try:
        rows, has_unclosed_quote = split_records(read_text(file))
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", []
    except UnicodeDecodeError:
        return "bad_encoding", []
    columns = FEED_COLUMNS.get(file["dataset"])
    header = rows[0] if rows else []
    if not columns or not set(columns) <= set(header):
        return "missing_column", []
    if has_unclosed_quote or any(len(row) > len(header) for row in rows):
        return "bad_csv", []
    padded_rows = (row + [""] * len(header) for row in rows[1:])
    return "ok", [
        {name: row[header.index(name)] or None for name in columns}
        for row in padded_rows
    ]


def read_dataset(files: list[Record], dataset: str) -> list[Record]:
    """Return the records from all valid files in the dataset."""
    return [
        record
        for file in files
        if file["dataset"] == dataset
        for record in read_file(file)[1]
    ]
