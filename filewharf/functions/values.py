"""Strict parsing of strings to typed values. Spark's built-in casts trim, lose precision and accept loose dates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class ValueType(NamedTuple):
    """A SQL type and the regex that the entire input must match. Plain strings need no pattern."""

    sql_type: str
    pattern: str | None = None

    def parse(self, text: Column) -> Column:
        """Cast ``text`` to this type, returning null if it is empty, malformed or out of range."""
        if self.pattern is None:
            return F.when(text != "", text)
        return F.when(
            text.rlike(rf"\A(?:{self.pattern})\z"), text.try_cast(self.sql_type)
        )


TEXT = ValueType("string")
INT = ValueType("int", "-?[0-9]+")
BIGINT = ValueType("bigint", "-?[0-9]+")
MONEY = ValueType("decimal(18,2)", r"-?[0-9]+(?:\.[0-9]{1,2})?")
DATE = ValueType("date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
