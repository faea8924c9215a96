"""Schemas for the sales feed and each layer built from it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*parts: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


# The twelve feed columns in source order, as (column name, source column name, data type).
_FEED_LAYOUT = [
    ("branch_id", "Branch_ID", TEXT),
    ("dealer_id", "Dealer_ID", TEXT),
    ("model_id", "Model_ID", TEXT),
    ("revenue", "Revenue", LONG),
    ("units_sold", "Units_Sold", INT),
    ("date_id", "Date_ID", TEXT),
    ("sale_day", "Day", INT),
    ("sale_month", "Month", INT),
    ("sale_year", "Year", INT),
    ("branch_name", "BranchName", TEXT),
    ("dealer_name", "DealerName", TEXT),
    ("product_name", "Product_Name", TEXT),
]
FEED_SCHEMA = struct(**{name: dtype for name, _, dtype in _FEED_LAYOUT})
FEED_COLUMNS = FEED_SCHEMA.fieldNames()
SOURCE_COLUMN_NAMES = {name: source_name for name, source_name, _ in _FEED_LAYOUT}

# Rows with the same GRAIN values are versions of one sale. VERSION_COLUMNS orders them from
# oldest to newest; ARRIVAL_COLUMNS orders them by when they reached the warehouse.
GRAIN = ["branch_id", "dealer_id", "model_id", "date_id"]
VERSION_COLUMNS = ["modified_at", "row_id"]
ARRIVAL_COLUMNS = ["landed_at", "row_id"]
MEASURES = ["revenue", "units_sold", "rev_per_unit"]
DERIVED_COLUMNS = ["model_category", "rev_per_unit"]

BRONZE_SCHEMA = struct(
    struct(row_id=LONG),
    FEED_SCHEMA,
    source_system=TEXT,
    modified_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
)
SILVER_SCHEMA = struct(BRONZE_SCHEMA, model_category=TEXT, rev_per_unit=DOUBLE)
WATERMARK_SCHEMA = struct(source_system=TEXT, mark=TIMESTAMP_NTZ)
CANCELLED_SALES_SCHEMA = struct(
    select_fields(FEED_SCHEMA, GRAIN), cancelled_at=TIMESTAMP_NTZ
)
CANCELLATION_NOTICE_SCHEMA = struct(
    struct(cancel_id=LONG), CANCELLED_SALES_SCHEMA, landed_at=TIMESTAMP_NTZ
)

# Each gold row stores its feed version, so a late-arriving older version cannot overwrite it, and
# the runs that created and updated it. All four columns are null in externally imported rows.
LINEAGE_SCHEMA = struct(
    select_fields(BRONZE_SCHEMA, VERSION_COLUMNS),
    created_in_run=INT,
    updated_in_run=INT,
)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension with a business id, a surrogate key and an optional label column."""

    name: str
    label: str | None = None
    renamable: bool = False
    """Whether rows with the same id can have different labels."""
    grows: bool = False
    """Whether the dimension's cardinality grows with sales volume."""

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def labels(self) -> list[str]:
        return [self.label] if self.label else []

    @property
    def schema(self) -> StructType:
        return struct(
            select_fields(SILVER_SCHEMA, [self.id, *self.labels]), **{self.key: LONG}
        )


BRANCH = Dimension("branch", "branch_name", renamable=True, grows=True)
DEALER = Dimension("dealer", "dealer_name", renamable=True, grows=True)
MODEL = Dimension("model", "model_category")
DATE = Dimension("date")
DIMENSIONS = [BRANCH, DEALER, MODEL, DATE]

FACT_KEYS = [dimension.key for dimension in DIMENSIONS]
LABEL_COLUMNS = [label for dimension in DIMENSIONS for label in dimension.labels]
FACT_SCHEMA = struct(
    select_fields(SILVER_SCHEMA, MEASURES), **dict.fromkeys(FACT_KEYS, LONG)
)
FLAT_SALES_SCHEMA = select_fields(SILVER_SCHEMA, [*GRAIN, *LABEL_COLUMNS, *MEASURES])
