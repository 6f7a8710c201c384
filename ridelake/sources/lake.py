"""Reading a lake of monthly Parquet files kept under ``<root>/<dataset>/<YYYY>/``.

``list_lake`` lists the stored objects with Spark's ``binaryFile`` source
(paths and sizes only; file contents are never read) and ``read_footers``
reads each data file's footer schema in the executors, giving a listing
with the same columns as the ``lake_files`` table, so every audit report
runs on a live lake too.  ``read_lake`` then reads the chosen data files
with one Parquet read per distinct footer schema, casts each to the
canonical trip layout and combines them by name: types that drift between
files never meet inside one read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.paths import named_month
from ridelake.operators.lake import LAKE_COLUMNS, canonical_trips, union_canonical
from ridelake.operators.schema_audit import data_files

LISTING_SCHEMA = ("path string, size_bytes bigint, modified_at timestamp_ntz, "
                  "columns array<struct<name:string,type:string,nullable:boolean>>, location string")


def relative_path(location, root: str, root_name: str):
    """``<root_name>/<path below the root>`` for a file location below ``root``.

    ``root`` may carry a scheme or not; the location is matched on the
    root's path part, so ``/data/lake`` and ``hdfs://nn/data/lake`` agree.
    A data file may be a folder of part files, as Spark writes it; its parts
    all have the folder's path.
    """
    root_path = urlparse(root).path.rstrip("/") + "/"
    start = F.instr(location, root_path) + F.lit(len(root_path))
    return F.concat(F.lit(root_name + "/"), F.regexp_replace(F.substr(location, start), r"(?s)^(.*?\.parquet)/.*$", "$1"))


def list_lake(spark: SparkSession, root: str, root_name: str = "lake") -> DataFrame:
    """Every visible object below ``root``: lake-relative path, size, modification time, location.

    Names starting with '.' or '_' (checksums, commit markers) are hidden by
    Spark's file listing and do not appear.
    """
    objects = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path", "length", "modificationTime"))
    return objects.select(relative_path(F.col("path"), root, root_name).alias("path"),
                          F.col("length").alias("size_bytes"),
                          F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                          F.col("path").alias("location"))


def spark_type_name(arrow_type) -> str:
    """Spark's short type name for an Arrow type read from a Parquet footer."""
    import pyarrow as pa

    t = arrow_type
    if pa.types.is_null(t):  # a column without any value, which Parquet stores as 32-bit integers
        return "int"
    simple = [(pa.types.is_int8, "tinyint"), (pa.types.is_int16, "smallint"), (pa.types.is_int32, "int"),
              (pa.types.is_int64, "bigint"), (pa.types.is_float32, "float"), (pa.types.is_float64, "double"),
              (pa.types.is_boolean, "boolean"), (pa.types.is_date32, "date"), (pa.types.is_string, "string"),
              (pa.types.is_large_string, "string"), (pa.types.is_binary, "binary")]
    for test, name in simple:
        if test(t):
            return name
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


def file_system_of(location: str):
    """The Arrow file system of a file or folder that Spark names, and its path there."""
    import pyarrow.fs as pafs

    if location.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + location[len("file:"):].lstrip("/")
    fs, path = pafs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs, path


def read_footers(objects: DataFrame) -> DataFrame:
    """Add each Parquet object's footer schema as ``columns``; null when unreadable or not Parquet.

    Footers are read in the executors with pyarrow, one small read per file.
    """
    def footers(batches):
        import pyarrow.parquet as pq

        for batch in batches:
            out = []
            for location, path in zip(batch["location"], batch["path"]):
                cols = None
                if path.endswith(".parquet"):
                    fs, local = file_system_of(location)
                    with fs.open_input_file(local) as handle:
                        size = handle.size()
                        ends = handle.read_at(4, size - 4) if size >= 12 else b""
                        # An empty or unfinished object lacks the closing mark and is no Parquet file.
                        if ends == b"PAR1":
                            try:
                                schema = pq.read_schema(handle)
                            except Exception as error:
                                raise ValueError(f"cannot read the Parquet footer of {location}") from error
                            cols = [{"name": f.name, "type": spark_type_name(f.type), "nullable": f.nullable}
                                    for f in schema]
                out.append(cols)
            batch = batch.copy()
            batch["columns"] = out
            yield batch[["path", "size_bytes", "modified_at", "columns", "location"]]

    return objects.select("path", "size_bytes", "modified_at", "location").mapInPandas(footers, LISTING_SCHEMA)


def lake_listing(spark: SparkSession, root: str, root_name: str = "lake") -> DataFrame:
    """The lake listing with footer schemas, shaped like the ``lake_files`` table plus ``location``."""
    return read_footers(list_lake(spark, root, root_name))


def decoded_file_path():
    """The path of the file a row was read from, as plain text.

    ``_metadata.file_path`` is a URI with escapes (a space is ``%20``); a
    literal '+' is protected before decoding so it stays a '+'.
    """
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def _declared_schema(columns) -> str:
    return ", ".join(f"`{c['name']}` {c['type']}" for c in columns)


def read_by_schema(spark: SparkSession, locations: Sequence[str], shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Parquet tables or files of differing schemas as one table; ``shape`` brings each schema to the common layout.

    Locations with one schema are read together.  A location that cannot be read is
    an error that names it.
    """
    groups: dict[str, list[str]] = {}
    for location in locations:
        try:
            schema = spark.read.parquet(location).schema
        except (PySparkException, Py4JJavaError) as error:
            raise ValueError(f"cannot read the Parquet file {location}") from error
        groups.setdefault(schema.json(), []).append(location)
    return union_canonical([shape(spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*members))
                            for schema, members in groups.items()])


def read_lake(spark: SparkSession, listing: DataFrame, dataset: str, first: int, last: int,
              root_name: str = "lake", columns: Sequence[str] = LAKE_COLUMNS, month: int | None = None,
              shape: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Canonical trips of ``dataset`` from data files in year folders ``first..last``.

    ``month`` keeps only the files named for that month, and ``shape`` brings each
    schema to another layout than the given canonical ``columns``.  A non-empty data
    file without a readable footer is an error that names it.

    Year folders are chosen from the listing before anything is read.  The
    chosen files are grouped by footer schema on the driver (the groups are
    as many as there are distinct schemas, and Spark needs the file paths
    there to plan any read); each group is read with its own schema.
    """
    files = data_files(listing, dataset, lake_root=root_name).filter(F.col("year").between(first, last))
    if month is not None:
        files = files.filter(named_month("path") == month)
    groups = (files.select("location", F.to_json("columns").alias("fingerprint"))
              .groupBy("fingerprint").agg(F.sort_array(F.collect_list("location")).alias("locations")).collect())
    if not groups:
        raise ValueError(f"no {dataset} data files in year folders {first}..{last}")
    for group in groups:
        if group.fingerprint is None:
            raise ValueError(f"cannot read the Parquet files {', '.join(group.locations[:10])}")
    parts = []
    for group in sorted(groups, key=lambda g: g.fingerprint):
        footer = json.loads(group.fingerprint)
        first_location = group.locations[0]
        qualified_root = first_location[: first_location.rfind(f"/{dataset}/")]
        df = spark.read.schema(_declared_schema(footer)).parquet(*group.locations)
        df = df.withColumn("source_path", relative_path(decoded_file_path(), qualified_root, root_name))
        parts.append(shape(df) if shape else canonical_trips(df, dataset, columns))
    return union_canonical(parts)
