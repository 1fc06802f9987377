"""Parse CSV stored in a string column, for files that must be validated in full before any record is used.

The dialect is comma-delimited with LF or CRLF line endings. Quoted fields may contain commas, line breaks and
doubled quotes. A backslash, a lone CR and a quote that does not open its field are treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns behave the same in the Java and Python regex engines.
OPENING_QUOTE = r'"(?<![^,\n]")'
STRAY_QUOTE = r'"(?<=[^,\n]")'
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
QUOTED_VALUE = f'{OPENING_QUOTE}{_QUOTED_CONTENT}"'

# In these two patterns, an unclosed quote consumes the rest of the input.
_RECORD = rf'(?:[^"\r\n]++|{OPENING_QUOTE}{_QUOTED_CONTENT}"?+|"|\r(?!\n))++'
_FIELD = f'(?:"{_QUOTED_CONTENT}"?+)?+[^,]*+'


def records(text: Column) -> Column:
    """Split CSV text into records without line endings, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def split_fields(record: Column) -> Column:
    """Split a record into field values. Records without quotes only need a plain split on commas."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, f'^"({_QUOTED_CONTENT})', 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, f'(?s)^"{_QUOTED_CONTENT}"?+(.*)', 1)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def mask_quoted_values(text: Column) -> Column:
    """Replace each quoted value with 'x' and CRLF with LF, so every remaining comma and LF is a delimiter."""
    return F.replace(
        F.regexp_replace(text, QUOTED_VALUE, "x"), F.lit("\r\n"), F.lit("\n")
    )


def csv_shape_metrics(masked_text: Column) -> list[Column]:
    """Compute `line_count`, `width` (max field count) and the `unclosed` quote flag of `mask_quoted_values` output."""
    lines = F.array_remove(F.split(masked_text, "\n"), "")
    comma_counts = F.transform(
        lines,
        lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))),
    )
    return [
        F.size(lines).alias("line_count"),
        (F.array_max(comma_counts) + 1).alias("width"),
        (masked_text.contains('"') & masked_text.rlike(OPENING_QUOTE)).alias(
            "unclosed"
        ),
    ]
