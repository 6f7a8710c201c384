"""Expressions on lake object paths.

Lake objects live at ``<root>/<dataset>/<YYYY>/<name>``; monthly trip files
are named ``<dataset>_tripdata_<YYYY>-<MM>.parquet``.  Every trip row carries
the path of the file it was read from in ``source_path``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LAKE_ROOT = "lake"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def data_file_pattern(lake_root: str = DEFAULT_LAKE_ROOT) -> str:
    """A Parquet object directly inside a four-digit year folder of a dataset."""
    return rf"^{lake_root}/([^/]+)/(\d{{4}})/([^/]+\.parquet)$"


def _all_digits(text: Column, length: int) -> Column:
    return (F.length(text) == F.lit(length)) & (F.translate(text, "0123456789", "") == F.lit(""))


def folder_year(path, lake_root: str = DEFAULT_LAKE_ROOT) -> Column:
    """Integer year folder of ``<root>/<dataset>/<YYYY>/...``; null otherwise.

    Evaluated on every trip row, so it finds the slash after the dataset
    once and reads the year at fixed offsets from it, with no regular
    expression and no splitting of the path.
    """
    p = _col(path)
    start = len(lake_root) + 2
    slash = F.locate("/", p, start)
    year = F.substr(p, slash + F.lit(1), F.lit(4))
    ok = (p.startswith(lake_root + "/") & (slash > F.lit(start))
          & (F.substr(p, slash + F.lit(5), F.lit(1)) == F.lit("/")) & _all_digits(year, 4))
    return F.when(ok, year.cast("int")).otherwise(F.lit(None).cast("int"))


def in_year_folder_range(path, dataset: str, first: int, last: int,
                         lake_root: str = DEFAULT_LAKE_ROOT) -> Column:
    """True for paths inside year folders ``first..last`` of ``dataset``.

    The same test as ``folder_year(path).between(first, last)`` on that
    dataset's paths, written as a prefix and a set lookup of the
    ``YYYY/`` text after it: a filter evaluates it on every row and does
    not share parts between comparisons.
    """
    p = _col(path)
    prefix = f"{lake_root}/{dataset}/"
    folders = [f"{y:04d}/" for y in range(first, last + 1)]
    return p.startswith(prefix) & F.substr(p, F.lit(len(prefix) + 1), F.lit(5)).isin(*folders)




def _named_parts(path):
    """Year and month text of a name ending in ``_YYYY-MM.parquet``, and whether it does.

    Fixed offsets from the end of the name, no regular expression: this runs
    on every trip row when writing monthly partitions.
    """
    p = _col(path)
    tail = F.substring(p, -16, 16)
    year = F.substring(tail, 2, 4)
    month = F.substring(tail, 7, 2)
    ok = (tail.endswith(".parquet") & (F.substring(tail, 1, 1) == F.lit("_"))
          & (F.substring(tail, 6, 1) == F.lit("-")) & _all_digits(year, 4) & _all_digits(month, 2))
    return year, month, ok


def named_month(path) -> Column:
    """Month number of a ``..._YYYY-MM.parquet`` file name; null otherwise."""
    _, month, ok = _named_parts(path)
    return F.when(ok, month.cast("int")).otherwise(F.lit(None).cast("int"))


def named_year(path) -> Column:
    """Year of a ``..._YYYY-MM.parquet`` file name; null otherwise."""
    year, _, ok = _named_parts(path)
    return F.when(ok, year.cast("int")).otherwise(F.lit(None).cast("int"))


def year_folder_bounds(dataset: str, first: int, last: int,
                       lake_root: str = DEFAULT_LAKE_ROOT) -> tuple[str, str]:
    """Half-open string range of paths in year folders ``first..last``.

    A range on ``source_path`` is pushed into the Parquet scan, where row
    groups whose path statistics fall outside it are skipped.
    """
    return f"{lake_root}/{dataset}/{first:04d}/", f"{lake_root}/{dataset}/{last + 1:04d}/"


def names_month_of(path, ts) -> Column:
    """True when ``path`` ends in ``_YYYY-MM.parquet`` naming the calendar month of ``ts``.

    Meant for filters over every trip row: the seven characters before
    ``.parquet`` are compared with the time's own ``yyyy-MM`` text, which is
    all digits and a dash, so a match also proves the name's shape.  This
    is about four times cheaper per row than parsing the year and month out
    of the name, and a filter does not share the parsed parts between its
    two comparisons.
    """
    p = _col(path)
    return (p.endswith(".parquet") & (F.substring(p, -16, 1) == F.lit("_"))
            & (F.substring(p, -15, 7) == F.date_format(_col(ts), "yyyy-MM")))
