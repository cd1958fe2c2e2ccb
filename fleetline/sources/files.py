"""File sources: monthly trip files, CSV with or without declared types,
external tables over files left in place, and seeds."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetline.operators.staging import conform


def month_file_names(service: str, start: date, end: date, extension: str = "parquet") -> list[str]:
    """Names of the monthly files of every month from ``start``'s month to
    ``end``'s month inclusive, for example ``yellow_tripdata_2024-03.parquet``."""
    names = []
    year, month = start.year, start.month
    while (year, month) <= (end.year, end.month):
        names.append(f"{service}_tripdata_{year:04d}-{month:02d}.{extension}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return names


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def scan_month_files(spark: SparkSession, root: str, names: list[str], declared: StructType | None = None) -> DataFrame:
    """Read monthly files, all Parquet or all CSV with a header.

    Names, types and presence of columns may drift from month to month.  Files
    with equal columns are read in one scan, however many they are; with
    ``declared``, each scan is brought to these columns before the scans are
    stacked.  ``filename`` is the name of the monthly file a row came from,
    which may be a folder of part files.
    """
    def read(*files: str, infer: bool = True) -> DataFrame:
        paths = [f"{root.rstrip('/')}/{name}" for name in files]
        if names[0].endswith(".parquet"):
            return spark.read.parquet(*paths)
        return spark.read.csv(paths, header=True, inferSchema=infer)

    alike: dict[str, list[str]] = {}
    for name in names:
        # From the file's footer, or its header line.
        alike.setdefault(read(name, infer=False).schema.json(), []).append(name)
    frames = []
    for files in alike.values():
        rows = read(*files)
        name = F.regexp_extract("_metadata.file_path", r"([^/]+_tripdata_[0-9]{4}-[0-9]{2}\.[^/]+)", 1)
        rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() != "filename"], name.alias("filename"))
        frames.append(conform(rows, declared) if declared else rows)
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames)


def scan_months(spark: SparkSession, root: str, service: str, start: date, end: date, extension: str = "parquet",
                declared: StructType | None = None) -> tuple[DataFrame | None, list[str]]:
    """One service's monthly files for the months touching [start, end].

    Returns the stacked rows (None when no file exists) and the names of the
    months without a file, which are skipped.
    """
    names = month_file_names(service, start, end, extension)
    present = [name for name in names if path_exists(spark, f"{root.rstrip('/')}/{name}")]
    rows = scan_month_files(spark, root, present, declared) if present else None
    return rows, [name for name in names if name not in present]


def file_marks(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modified`` of every data file below a file or
    folder; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def scan_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """CSV with a header; types inferred, or every column as text."""
    return spark.read.csv(path, header=True, inferSchema=infer)


def load_csv_files(spark: SparkSession, pattern: str, table: str) -> DataFrame:
    """Load CSV files (plain or gzipped; a glob may name many) with a header
    and inferred types into ``table``, replacing it.  Gzipped files are not
    splittable, so each is read by one task."""
    df = spark.read.csv(pattern, header=True, inferSchema=True)
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def external_csv(spark: SparkSession, name: str, path: str, schema: StructType) -> DataFrame:
    """A typed view over CSV files left in place.

    The files are read as text (header skipped, extra trailing fields
    ignored, short rows padded with NULL) and each column is then cast
    strictly, so a value of the wrong type fails the query instead of turning
    silently into NULL.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text_schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.createOrReplaceTempView(name)
    return typed


def external_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A catalog table over Parquet files left in place; nothing is copied."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Load a typed lookup CSV as a table, replacing it."""
    df = spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)
    df.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)
