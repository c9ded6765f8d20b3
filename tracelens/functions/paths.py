"""Expressions over the file paths that identify runs, grids and files.

Simulation output is laid out as ``<root>/sims/RUN/...`` for runs and
``<root>/grids/GRID/...`` for recorded grid states.  These expressions pull
the run or grid key and the file extension out of a path column, so every
table can carry its key from the scan onwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_DIR_PATTERN = r"/sims/([^/]+)/"
GRID_DIR_PATTERN = r"/grids/([^/]+)/"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def _segment_after(p: Column, marker: str) -> Column:
    """The text between the first ``marker`` and the next ``/``; null unless both exist."""
    at = F.instr(p, marker)
    rest = F.substr(p, at + len(marker))
    return F.when((at > 0) & (F.instr(rest, "/") > 1), F.substring_index(rest, "/", 1))


def run_id(path: Column | str) -> Column:
    """The path segment after ``/sims/``; null when the path has none.

    Plain string functions rather than ``RUN_DIR_PATTERN``: this runs on
    every line of every table and needs no regular expression.
    """
    p = F.col(path) if isinstance(path, str) else path
    return _segment_after(p, "/sims/")


def grid_id(path: Column | str) -> Column:
    """The path segment after ``/grids/``; null when the path has none."""
    p = F.col(path) if isinstance(path, str) else path
    return _nonempty(F.regexp_extract(p, GRID_DIR_PATTERN, 1))


def extension(path: Column | str) -> Column:
    """The file extension without its dot (``out``, ``ev``, ``log``)."""
    p = F.col(path) if isinstance(path, str) else path
    last = F.substring_index(p, ".", -1)
    return F.when(F.contains(p, F.lit(".")) & ~F.contains(last, F.lit("/")), _nonempty(last))


def folder(path: Column | str) -> Column:
    """Everything before the last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def basename(path: Column | str) -> Column:
    """The last ``/``-separated segment."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)
