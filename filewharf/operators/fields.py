"""Extract typed fields from the text of business documents."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filewharf.functions.values import DATE, ValueType


class Field(NamedTuple):
    """A typed column called ``name``, parsed from the token after the first ``{label}: `` in a text."""

    name: str
    labels: Sequence[str]
    value_type: ValueType

    def word(self, text: Column | str) -> Column:
        label_pattern = "|".join(map(re.escape, self.labels))
        return F.regexp_extract(text, rf"(?:{label_pattern}): ([^ \t\r\n]*)", 1)


# Order fields, with their English and Japanese labels.
ORDER_NO = Field("order_no", ("Order", "注文"), ValueType("bigint", "[0-9]{1,18}"))
ORDER_DATE = Field("order_date", ("Date", "日付"), DATE)
TOTAL = Field(
    "total",
    ("Total", "合計"),
    ValueType("decimal(18,2)", r"[0-9]{1,16}(?:\.[0-9]{1,2})?"),
)
ORDER_FIELDS = (ORDER_NO, ORDER_DATE, TOTAL)


def with_fields(
    df: DataFrame, text: Column | str, fields: Sequence[Field] = ORDER_FIELDS
) -> DataFrame:
    """Add one column per field, null if the label is missing or its first value is malformed."""
    extracted = df.withColumns({field.name: field.word(text) for field in fields})
    return extracted.withColumns(
        {field.name: field.value_type.parse(F.col(field.name)) for field in fields}
    )
