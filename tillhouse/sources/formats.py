"""File formats for table storage."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Nulls are written as empty fields and empty strings as "". Spark's reader only distinguishes them if
# ``nullValue`` is a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    write_options=_CSV_DIALECT,
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)
