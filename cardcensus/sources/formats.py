"""File formats and the read and write options needed for a lossless round trip."""

import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_RFC_4180_OPTIONS = {
    **ISO_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
JSON = FileFormat(
    "json",
    {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"},
    {**ISO_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
)
# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them
# if its nullValue is a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    _RFC_4180_OPTIONS,
    {
        **_RFC_4180_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
)

FORMATS = {
    file_format.name: file_format
    for file_format in (PARQUET, CSV, JSON, FileFormat("orc"))
}
