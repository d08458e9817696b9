"""Table schemas. Column order matches the field order of the input CSV files."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_NUMBER = DoubleType()
_WHOLE = LongType()
_REPORT_FIELDS = {
    "time_stamp": _TEXT,
    "longitude": _NUMBER,
    "latitude": _NUMBER,
    "wifi_infos": _TEXT,
}

SHOPS = _build_schema(
    shop_id=_TEXT,
    category_id=_TEXT,
    longitude=_NUMBER,
    latitude=_NUMBER,
    price=_NUMBER,
    mall_id=_TEXT,
)
VISITS = _build_schema(user_id=_TEXT, shop_id=_TEXT, **_REPORT_FIELDS)
REQUESTS = _build_schema(row_id=_WHOLE, user_id=_TEXT, mall_id=_TEXT, **_REPORT_FIELDS)
REPORTS = {"visits": VISITS, "requests": REQUESTS}
PREDICTIONS = _build_schema(row_id=_WHOLE, shop_id=_TEXT)
LINES = _build_schema(file_name=_TEXT, line_no=_WHOLE, line=_TEXT)
