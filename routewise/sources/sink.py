"""Writing the worksheet file, and tables that are read while they are renewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routewise.schema import WORKSHEET_HEADERS


def write_worksheet(report: DataFrame, path: str, display_names: bool = False) -> None:
    """Write the worksheet as CSV with a header, replacing any earlier output at ``path``.

    Quotes inside fields are doubled, empty strings stay distinguishable from nulls,
    and white space is kept. ``display_names`` uses the office's column headers.
    Spark writes one part file per task; the folder is the worksheet.
    """
    if display_names:
        report = report.withColumnsRenamed(WORKSHEET_HEADERS)
    (
        report.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_worksheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A worksheet as :func:`write_worksheet` wrote it, every value unchanged.

    Text such as ``N/A`` stays text, and empty strings stay apart from nulls.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        # The reader turns an empty field into this text and then into null, so it must not be
        # the empty text, which a quoted empty field stands for.
        .option("nullValue", "\ue000")
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def _versions(spark: SparkSession, path: str, marker: str = "") -> list[int]:
    """Numbers of the versions below ``path``, or only of those that hold the file ``marker``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*{marker}")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    return [int(str(f.getPath()).rpartition("version=")[2].split("/")[0]) for f in found]


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table at ``path``.

    :func:`read_published` goes on to return the version before until this one is whole.
    Versions stay until their owner expires them, so that no reader loses its files.
    """
    number = max(_versions(df.sparkSession, path), default=0) + 1
    df.write.parquet(f"{path}/version={number}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The latest whole version of the table at ``path``."""
    whole = _versions(spark, path, "/_SUCCESS")
    if not whole:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(f"{path}/version={max(whole)}")
