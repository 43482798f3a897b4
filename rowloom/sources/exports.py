"""Read and write JSON Lines exports. Table ``t`` is stored as a file or folder named ``t.json``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowloom.sources.folders import Folder

_ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Write one strict JSON object per row, omitting nulls, with microsecond-precision UTC timestamps.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": f"{_ISO_MICROSECONDS}'Z'",
    "timestampNTZFormat": _ISO_MICROSECONDS,
}


def export_path(folder: str, table: str) -> str:
    """Return the path of a table's export."""
    return f"{str(folder).rstrip('/')}/{table}.json"


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an export into a ``line`` column, including blank and malformed lines.

    Spark strips a byte order mark (BOM) at the start of a file. Leading BOMs are stripped from
    every line here so that the result does not depend on file boundaries.
    """
    lines = spark.read.schema("line STRING").text(export_path(folder, table))
    strip_bom_expr = r"regexp_replace(line, '^\ufeff+', '')"
    return lines.selectExpr(
        rf"if(startswith(line, '\ufeff'), {strip_bom_expr}, line) AS line"
    )


def write_lines(lines: DataFrame, folder: str, table: str) -> None:
    """Write the ``line`` column verbatim as a new export."""
    lines.select("line").write.text(export_path(folder, table))


def write_export(df: DataFrame, folder: str, table: str) -> str | None:
    """Write a DataFrame as JSON Lines with column names as keys, replacing any existing export.

    Files are written to a sibling staging folder that is renamed on success, so a failed write
    changes nothing. An existing export is kept as a backup. Return the backup path, or ``None``
    if there was no previous export.
    """
    export_dir = Folder(df.sparkSession, folder)
    name = f"{table}.json"
    staging = export_dir.temporary(f"_staged-{table}")
    backup = f"_replaced-{table}-{uuid4().hex}"
    try:
        df.write.options(**_JSON_OPTIONS).mode("append").json(staging.path)
        if export_dir.has(name):
            export_dir.rename(name, backup)
        export_dir.rename(staging.name, name)
    finally:
        if export_dir.has(backup) and not export_dir.has(name):
            export_dir.rename(backup, name)
        staging.remove()
    return export_dir.child(backup) if export_dir.has(backup) else None
