"""Word rules that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def word_count(text: Column) -> Column:
    """Words in `text`; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text, empty for null. `split()` on the result yields the words of `WORD`."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def lower_ascii(data: bytes) -> bytes:
    """The bytes with A-Z in lower case and everything else untouched."""
    return data.translate(_LOWER)


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until `df` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_field(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of `df` with one more column."""
    return StructType([*df.schema.fields, StructField(name, DataType.fromDDL(kind))])
