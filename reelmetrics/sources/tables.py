"""Reading source tables and giving rows a stable identity in file order.

Spark has no row order, so every source read carries two hidden columns taken
from the Parquet scan: the file path and the row's position inside that file.
Ordering by ``(file path, row index)`` is file order for any number of files;
``add_row_id`` turns it into a dense 0-based id without a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_COL = "_file_path"
ROW_COL = "_row_index"
POSITION_COLUMNS = (FILE_COL, ROW_COL)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table as delivered, plus its file-order position columns."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def read_plain(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table as delivered, without position columns."""
    return spark.read.parquet(table_path(source_dir, name))


def file_order() -> Column:
    """Sort key of file order; compare with min/max or min_by."""
    return F.struct(F.col(FILE_COL), F.col(ROW_COL))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in POSITION_COLUMNS if c in df.columns])


def add_row_id(df: DataFrame, name: str = "bronze_id") -> DataFrame:
    """Dense 0-based id in file order.

    Rows are counted per file (one small row per file), the counts are turned
    into running offsets, and each row's id is its file's offset plus its
    index inside the file. The only global step runs over one row per file,
    so the cost does not grow with the row count. The offsets go to the rows,
    which stay where they were read: dealt out by file, a large file would end in one task.
    """
    per_file = df.groupBy(FILE_COL).agg(F.max(ROW_COL).alias("_last_row"))
    offsets = per_file.select(
        FILE_COL,
        F.coalesce(
            F.sum(F.col("_last_row") + 1).over(
                Window.orderBy(FILE_COL).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        df.join(F.broadcast(offsets), FILE_COL, "inner")
        .withColumn(name, (F.col("_offset") + F.col(ROW_COL)).cast("bigint"))
        .drop("_offset")
    )


NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan", "None")
#: Types a text column may turn out to have, the first that fits all its values.
INFERRED_TYPES = ("bigint", "double", "timestamp_ntz")


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multi_line: bool = False,
    position: str | None = None,
) -> DataFrame:
    """A headed CSV file or folder; null tokens become null in columns of any type.

    Columns named in ``schema`` get the types given there, where a value that
    does not fit becomes null. Other types are inferred from all values that are
    not null. Quoted fields use doubled quotes; they may span lines with
    ``multi_line``, which reads each file in one task. ``position`` may name a
    column for the file and number of each row.
    """
    text = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).csv(path)
    place = [F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("number")).alias(position)] if position else []
    cells = text.select(*(F.when(~F.col(f"`{c}`").isin(*null_tokens), F.col(f"`{c}`")).alias(c) for c in text.columns), *place)
    types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)} if schema else {}
    open_columns = [c for c in cells.columns if c not in types and c != position]
    if open_columns:
        types |= _inferred_types(cells, open_columns)
    place = [F.col(position)] if position else []
    return cells.select(*(F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in cells.columns if c != position), *place)


def _inferred_types(cells: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest type that holds all values of each text column."""
    tests = {"boolean": lambda c: F.lower(c).isin("true", "false")}
    tests |= {t: lambda c, t=t: c.try_cast(t).isNotNull() for t in INFERRED_TYPES}
    fits = cells.agg(
        *(F.bool_and(F.when(F.col(f"`{c}`").isNotNull(), test(F.col(f"`{c}`")))).alias(f"{i} {t}") for i, c in enumerate(columns) for t, test in tests.items())
    ).first()
    return {c: next((t for t in tests if fits[f"{i} {t}"]), "string") for i, c in enumerate(columns)}


#: What exports write where a value is missing.
EXPORT_NULLS = ("", "NA", "N/A", "null", "NaN")


def land_csv(spark: SparkSession, path: str, landing: str, schema: str) -> DataFrame:
    """A headed CSV export as Parquet under ``landing``, with the position columns of ``read_table``.

    Text may span lines, so each file is read by one task; an export of many files
    is read by many. Rows are numbered as they are read, and the numbers
    saved with them: file order then no longer depends on how Spark deals out the
    files. Columns that ``schema`` does not name keep types inferred from their values.
    """
    rows = read_csv_table(spark, path, schema, EXPORT_NULLS, multi_line=True, position="_read")
    rows.write.mode("overwrite").parquet(landing)
    landed = spark.read.parquet(landing)
    # Numbers of one file follow each other without gaps, but do not start at 0.
    first = landed.groupBy(F.col("_read.file").alias(FILE_COL)).agg(F.min("_read.number").alias("_first"))
    return landed.withColumn(FILE_COL, F.col("_read.file")).join(F.broadcast(first), FILE_COL).select(
        *(F.col(f"`{c}`") for c in landed.columns if c != "_read"), FILE_COL, (F.col("_read.number") - F.col("_first")).alias(ROW_COL)
    )


def read_json_table(
    spark: SparkSession, path: str, orient: str = "records", schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """A JSON file or folder.

    ``records``: an object, or an array of objects, on each line; with
    ``multi_line`` one such document per file, over any number of lines.
    ``columns``: one ``{column: {row: value}}`` document per file; it is
    turned into rows by exploding each column map and regrouping by file and
    row key. All values are text then.
    """
    if orient == "records":
        reader = spark.read.option("multiLine", multi_line)
        return (reader.schema(schema) if schema is not None else reader).json(path)
    if orient != "columns":
        raise ValueError(f"unknown JSON orient: {orient}")
    text = spark.read.option("wholetext", True).text(path)
    parsed = text.select(
        F.col("_metadata.file_path").alias(FILE_COL), F.from_json("value", "map<string, map<string, string>>").alias("doc")
    )
    cells = parsed.select(FILE_COL, F.explode("doc").alias("column", "rows")).select(
        FILE_COL, "column", F.explode("rows").alias("row", "value")
    )
    wide = cells.groupBy(FILE_COL, "row").pivot("column").agg(F.first("value"))
    return wide.orderBy(FILE_COL, F.col("row").try_cast("bigint"), "row").drop(FILE_COL, "row")
