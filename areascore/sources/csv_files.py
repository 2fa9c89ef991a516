"""Read and write CSV with RFC 4180 quoting, which preserves arbitrary strings."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json, when
from pyspark.sql.types import StructType

# Strings that spreadsheets and data tools use to represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output.

    Array columns are serialized as JSON because CSV does not support them.
    """
    json_columns = {
        name: to_json(name) for name, dtype in rows.dtypes if dtype.startswith("array")
    }
    writer = rows.withColumns(json_columns).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    missing_words: Sequence[str] = ("",),
    *,
    lines: bool = False,
) -> DataFrame:
    """Read CSV files, failing on a header mismatch or a malformed row.

    Unquoted empty fields and strings that exactly match one of ``missing_words`` become null.
    Set ``lines`` if no field contains a line break, so large files can be split across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=not lines, enforceSchema=False, mode="FAILFAST"
    )
    if "" not in missing_words:
        # Spark reads a quoted empty string as null unless nullValue is set to something else.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    df = reader.schema(schema).csv(path)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: when(~col(name).isin(list(missing_words)), col(name))
            for name in string_columns
        }
    )
