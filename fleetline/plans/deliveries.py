"""Green trip files delivered as CSV text.

Each file is parsed line by line into the declared trip columns.  Lines that
are too short, or hold text where a time or a number belongs, are set aside in
a table of their own, so that one bad line never fails or blurs a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.plans.workspace import Workspace
from fleetline.schemas import GREEN_RAW
from fleetline.sinks.incremental import written_aside
from fleetline.sinks.tables import replace_table
from fleetline.sources.tables import TripSources

#: A comma and the field behind it, which may be quoted; quotes inside are doubled.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
#: How values of the typed columns are written.
WRITTEN = {
    "timestamp_ntz": r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    "bigint": r"\A[+-]?\d+\z",
    "decimal(38,9)": r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z",
}
COLUMNS = [field for field in GREEN_RAW.fields if field.name != "filename"]
#: How the first line of every file begins; files may have further columns.
HEADER = ",".join(field.name for field in COLUMNS)


def delivered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """``filename`` and ``line`` of CSV files, plain or gzipped.  A large plain file is read by several tasks."""
    name = F.regexp_extract("_metadata.file_path", r"([^/]+?)(\.gz)?$", 1)
    return spark.read.text(pattern).select(name.alias("filename"), F.col("value").alias("line"))


def lines_of(files: DataFrame) -> DataFrame:
    """The same for files kept as rows, with their whole text in ``body``."""
    return files.select("filename", F.explode(F.split("body", r"\r?\n")).alias("line"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``filename``, ``line``, the typed trip as ``trip`` and whether it is ``valid``, for every line with text
    but the headers.

    Spark's own CSV parser isn't used, as it fills short lines up with NULL and so hides lines that were cut off.
    """
    lines = lines.where((F.col("line") != "") & ~F.col("line").startswith(HEADER))
    # Fields come out of a generator, so the parser runs once a line and not once a column.
    rows = lines.select("filename", "line", F.inline(F.array(F.struct(_fields(F.col("line")).alias("fields")))))
    valid, values = F.size("fields") >= len(COLUMNS), []
    for i, field in enumerate(COLUMNS):
        text, kind = F.nullif(F.get("fields", F.lit(i)), F.lit("")), field.dataType.simpleString()
        value = F.when(text.rlike(WRITTEN[kind]), text.try_cast(field.dataType)) if kind in WRITTEN else text
        valid &= text.isNull() | value.isNotNull()
        values.append(value.alias(field.name))
    return rows.select("filename", "line", F.struct(*values).alias("trip"), valid.alias("valid"))


def _fields(line: Column) -> Column:
    def plain(field: Column) -> Column:
        inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(r'(?s)\A".*"\z'), inside).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), plain)


def load_lines(ws: Workspace, lines: DataFrame) -> DataFrame:
    """Replace the tables of delivered trips, of lines set aside, and the report on both; returns the trips."""
    parsed = written_aside(ws, parsed_lines(lines).withColumn("line", F.when(~F.col("valid"), F.col("line"))), "lines")
    replace_table(parsed.where("valid").select("filename", "trip.*"), ws.table("delivered_trips"))
    replace_table(parsed.where("NOT valid").select("filename", "line"), ws.table("lines_set_aside"))
    replace_table(load_report(parsed), ws.table("load_report"))
    return ws.spark.table(ws.table("delivered_trips"))


def load_report(parsed: DataFrame) -> DataFrame:
    """Per file, the rows loaded and the lines set aside."""
    return parsed.groupBy("filename").agg(F.count_if("valid").alias("rows_loaded"), F.count_if(~F.col("valid")).alias("lines_set_aside"))


def load_csv_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """The trips of all delivered green CSV files."""
    files = TripSources.at(spark, root).table("trip_files", ["filename", "body"])
    return load_lines(Workspace.create(spark, "deliveries"), lines_of(files))
