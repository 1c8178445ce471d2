"""Table schemas for every layer and the four dimensions of the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in column order."""

# A well-formed date id is this prefix followed by the zero-padded booking day number.
DATE_ID_PREFIX = "DT"
DATE_ID_DIGITS = 5
DATE_ID_WIDTH = len(DATE_ID_PREFIX) + DATE_ID_DIGITS
INITIAL_WATERMARK = "DT00000"

SOURCE_TABLE = "source_cars"
CONTROL_TABLE = "water_table"
FACT_TABLE = "factsales"
UNKNOWN_KEY = -1

# Column mapping for delivered files: (header name, source table column, data type).
FILE_MAPPING = (
    ("Branch_ID", "branch_id", "string"),
    ("Dealer_ID", "dealer_id", "string"),
    ("Model_ID", "model_id", "string"),
    ("Revenue", "revenue", "bigint"),
    ("Units_Sold", "units_sold", "bigint"),
    ("Date_ID", "date_id", "string"),
    ("Day", "sale_day", "int"),
    ("Month", "sale_month", "int"),
    ("Year", "sale_year", "int"),
    ("BranchName", "branch_name", "string"),
    ("DealerName", "dealer_name", "string"),
    ("Product_Name", "product_name", "string"),
)
HEADER_NAMES = tuple(header for header, _, _ in FILE_MAPPING)

SALE_SCHEMA = {column: data_type for _, column, data_type in FILE_MAPPING}
TEXT_COLUMNS = tuple(
    column for column, data_type in SALE_SCHEMA.items() if data_type == "string"
)
NUMBER_COLUMNS = tuple(
    column for column, data_type in SALE_SCHEMA.items() if data_type != "string"
)

LINES_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
WHOLE_FILES_SCHEMA = {"file_name": "string", "file_text": "string"}
ORIGIN_SCHEMA = {"file_name": "string", "position": "bigint"}
SOURCE_SCHEMA = SALE_SCHEMA | {"load_no": "int"}
CONTROL_SCHEMA = {"table_name": "string", "last_load": "string"}
SILVER_SCHEMA = SALE_SCHEMA | {"model_category": "string", "revenue_per_unit": "double"}


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate key, a natural key and at most one attribute.

    ``renamable`` means the same id can arrive with different attribute values, so a load must resolve the conflict.
    ``grows`` means the dimension's cardinality increases with sales volume.
    """

    name: str
    attribute: str | None = None
    renamable: bool = False
    grows: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def member_columns(self) -> tuple[str, ...]:
        return (self.id, self.attribute) if self.attribute else (self.id,)

    @property
    def schema(self) -> Schema:
        return {self.key: "bigint"} | dict.fromkeys(self.member_columns, "string")


BRANCH = Dimension("branch", "branch_name", renamable=True, grows=True)
DEALER = Dimension("dealer", "dealer_name", renamable=True, grows=True)
MODEL = Dimension("model", "model_category")
DATE = Dimension("date")
DIMENSIONS = (BRANCH, DEALER, MODEL, DATE)

ID_COLUMNS = tuple(dimension.id for dimension in DIMENSIONS)
FACT_KEYS = (DEALER.key, BRANCH.key, MODEL.key, DATE.key)
MEASURES_SCHEMA = {
    "revenue": "bigint",
    "units_sold": "bigint",
    "revenue_per_unit": "double",
}
FACT_SCHEMA = MEASURES_SCHEMA | dict.fromkeys(FACT_KEYS, "bigint")
FLAT_SALE_SCHEMA = {
    column: "string" for dimension in DIMENSIONS for column in dimension.member_columns
} | MEASURES_SCHEMA


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string accepted by Spark readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())
