"""Which documents are kept out of training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(id_column: str = "doc_id") -> Column:
    """A third of the ids, by a checksum of their text; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))
