"""Identifying the rows of a table of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A hash of id and text: repeated rows share it, and a null id has one too."""
    return F.xxhash64(id_col, text_col)
