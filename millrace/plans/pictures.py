"""Jobs over picture files as a whole-file reader returns them (``picture_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import blob_to_base64, file_stem
from millrace.operators.keyed import upsert_columns
from millrace.operators.relational import whole_row_max_by
from millrace.session import scratch_path, table
from millrace.sinks.files import write_blobs

DEFAULT_ROOT = "file:/data/inspect/pics/"


def pictures_in_folder(files: DataFrame, root: str, extension: str = ".jpg") -> DataFrame:
    """Files directly inside one sub-folder of ``root`` whose name ends with ``extension`` (case-sensitive)."""
    root = root if root.endswith("/") else root + "/"
    rest = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    inside = F.col("path").startswith(root) & rest.rlike(r"^[^/]+/[^/]+$")
    return files.where(inside & F.col("path").endswith(extension))


PICTURE_COLUMNS = ["path", "length", "content"]


def ingest_pictures(files: DataFrame, root: str, columns: list[str] = PICTURE_COLUMNS) -> DataFrame:
    """Keyed picture rows: key is the file name up to its first dot; the newest file (then larger path) wins.

    Leave ``content`` out of ``columns`` where the bytes aren't needed; they are then neither read nor shuffled.
    """
    picked = pictures_in_folder(files, root).select(
        file_stem("path").alias("row_key"), *{*columns, "path", "modification_time"}
    )
    best = whole_row_max_by(picked, ["row_key"], ["modification_time", "path"])
    return best.select("row_key", *columns)


def picture_ingest(spark: SparkSession, base: str, root: str = DEFAULT_ROOT, target: str | None = None,
                   existing: str | None = None) -> DataFrame:
    """Load the ``.jpg`` files of a folder and upsert them by key into the keyed picture table.

    ``existing`` is the current table's location (none for a first load); the upserted table is written to
    ``target``, a new location, and read back.
    """
    rows = ingest_pictures(table(spark, base, "picture_files"), root)
    if existing is not None:
        rows = upsert_columns(spark.read.parquet(existing), rows, "row_key", PICTURE_COLUMNS)
    location = target or scratch_path(spark, "picture-table")
    write_blobs(rows, location)
    return spark.read.parquet(location)


def picture_base64_export(spark: SparkSession, base: str, root: str = DEFAULT_ROOT,
                          blob_target: str | None = None) -> DataFrame:
    """Ingested pictures as unbroken Base64 text; the raw bytes are kept in a binary table."""
    rows = ingest_pictures(table(spark, base, "picture_files"), root)
    write_blobs(rows.select("row_key", "content"), blob_target or scratch_path(spark, "picture-blobs"))
    return rows.select("row_key", "length", blob_to_base64("content").alias("content_b64"))


# --- reference SQL (DuckDB), used by the tests to check the jobs above ----------------------------------------------

_PICS = """
SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS row_key, path, length, content, modification_time
FROM picture_files
WHERE starts_with(path, 'file:/data/inspect/pics/')
  AND regexp_full_match(substr(path, length('file:/data/inspect/pics/') + 1), '[^/]+/[^/]+')
  AND ends_with(path, '.jpg')
"""

PICTURE_INGEST_SQL = f"""
SELECT row_key, path, length, content FROM ({_PICS})
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY modification_time DESC, path DESC) = 1
"""

PICTURE_BASE64_EXPORT_SQL = f"""
SELECT row_key, length, base64(content) AS content_b64 FROM ({PICTURE_INGEST_SQL})
"""
