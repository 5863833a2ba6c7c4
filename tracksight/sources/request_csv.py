"""Request logs as CSV files with a header, columns bound by header name.

Spark's CSV reader applies one header to all files, so files whose columns
come in another order would be read into the wrong columns.  Here every file
is read without a header, each file's header line is found by its values,
and each data line takes its fields from the positions its own file's header
gives.  The header table has one row per file; AQE broadcasts it when it is
small and falls back to a shuffle join for very many files.  Reading a file
without such a header line fails with the file's name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Declared column types of a request log.
REQUEST_TYPES = {"Timestamp": "bigint", "User": "string", "Route": "string"}


def read_request_csv(spark: SparkSession, paths: str | Sequence[str],
                     types: Mapping[str, str] = REQUEST_TYPES) -> DataFrame:
    """Read CSV files binding columns by each file's header; text is not trimmed."""
    names = list(types)
    raw_cols = [f"c{i}" for i in range(len(names))]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in raw_cols))
           .options(header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                    mode="PERMISSIVE")
           .csv(paths if isinstance(paths, str) else list(paths))
           .withColumn("file", F.col("_metadata.file_path")))
    values = F.array(*[F.col(c) for c in raw_cols])
    is_header = F.array_sort(values) == F.array_sort(F.array(*[F.lit(n) for n in names]))
    headers = raw.where(is_header).select(
        "file", *[(F.array_position(values, n)).alias(f"pos_{n}") for n in names])
    data = raw.where(~is_header | is_header.isNull())
    bound = data.join(headers, "file", "left")

    def position(name: str):
        unknown = F.raise_error(F.concat(F.lit("no known header line in "), "file"))
        return F.coalesce(F.col(f"pos_{name}").cast("int"), unknown.cast("int"))

    return bound.select(*[F.element_at(values, position(n)).cast(t).alias(n)
                          for n, t in types.items()])
