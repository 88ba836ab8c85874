"""CSV export of event tables that reads back to exactly the same rows.

Options matter for an exact round trip:

* quotes are escaped by doubling (``escape='"'``), so JSON payloads with
  quotes survive;
* NULL is written as an empty unquoted field and empty text as ``""``;
* leading and trailing spaces are kept (Spark trims them by default when
  writing);
* records may span lines (``multiLine``) for values with newlines or
  carriage returns;
* times carry microseconds and their UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}


# A field can hold line ends, so one task reads a whole file.
FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=()) -> None:
    """Write ``df`` as a folder of CSV part files of at most ``FILE_ROWS`` rows, each with a header line."""
    df.write.mode(mode).option("maxRecordsPerFile", FILE_ROWS).partitionBy(*partition_by).options(**_COMMON, quoteAll="false", lineSep="\n").csv(path)


# Marker the reader returns for a quoted empty field, so that it can be told
# apart from an unquoted empty field (NULL) and turned back into ''.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a known schema."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    opts = dict(_COMMON)
    opts["emptyValue"] = _EMPTY_MARK
    df = (
        spark.read.options(**opts, multiLine="true", mode="FAILFAST", enforceSchema="false")
        .schema(schema)
        .csv(path)
    )
    cols = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def export_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the rows read back from it."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
