"""Read and write pipe-delimited UTF-8 files with headers, the delivery format of a register release.

Fields are quoted as in RFC 4180 and may span lines. An empty field is null; an empty string is written as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hexgrowth.sources.register import get_schema_ddl

RAW_RECORD = "raw_record"

_CSV_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame as pipe-delimited files to ``path``, which must not already exist."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_delimited(
    spark: SparkSession, path: str, table: str, line_sep: str = "\n"
) -> DataFrame:
    """Read pipe-delimited files using a table's declared schema. A header that does not match it fails the job.

    ``raw_record`` holds the original text of malformed records and is null otherwise. Multiline fields make
    the files non-splittable, so large datasets should be delivered as many files.
    """
    # Spark reads an empty field as this marker and the marker as null. With the default nullValue, "" is also null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(f"{get_schema_ddl(table)}, {RAW_RECORD} string").options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=True,
        nullValue=null_marker,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    return reader.csv(path)
