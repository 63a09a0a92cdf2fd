"""Schema definitions for every table and file that the library reads or writes."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
UNIT_COST = DecimalType(10, 4)
UNROUNDED_MONEY = DecimalType(22, 4)

SUBSTANCE = "bnf_chemical_substance"
GRAIN = ("year_month", "region_name", SUBSTANCE)
LINE_COLUMNS = (*GRAIN, "items", "nic")
FILE_KEY = ("site", "filename")

# Monthly files are saved as PCA_<YYYYMM>.csv.
FILE_PREFIX = "PCA_"
FILE_SUFFIX = ".csv"


def build_schema(**fields: DataType) -> StructType:
    """Build a schema from column names and data types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    columns = [(f"`{field.name}`", field.dataType.simpleString()) for field in schema]
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


PORTAL_RESPONSES_SCHEMA = build_schema(
    url=TEXT, site=TEXT, fetched_at=TIMESTAMP_NTZ, http_status=INT, body=TEXT
)
DOWNLOAD_LOG_SCHEMA = build_schema(
    downloaded_at=TIMESTAMP_NTZ,
    site=TEXT,
    year_month=TEXT,
    filename=TEXT,
    source_url=TEXT,
    file_size_bytes=BIGINT,
    status=TEXT,
    error_message=TEXT,
)
LANDED_FILES_SCHEMA = build_schema(
    site=TEXT, filename=TEXT, landed_at=TIMESTAMP_NTZ, content=TEXT
)
PRESCRIBING_ROWS_SCHEMA = build_schema(
    year_month=TEXT,
    region_name=TEXT,
    bnf_chemical_substance=TEXT,
    items=BIGINT,
    nic=DecimalType(16, 4),
    practice_code=TEXT,
    landed_at=TIMESTAMP_NTZ,
)
SUBSTANCE_LIST_SCHEMA = build_schema(bnf_chemical_substance=TEXT)

FILE_LISTING_SCHEMA = build_schema(
    site=TEXT, filename=TEXT, landed_at=TIMESTAMP_NTZ, size_bytes=BIGINT
)
COMBINED_SCHEMA = build_schema(**dict.fromkeys((*FILE_KEY, *LINE_COLUMNS), TEXT))
STAGED_SCHEMA = build_schema(
    year=INT,
    year_month=TEXT,
    region_name=TEXT,
    bnf_chemical_substance=TEXT,
    items=BIGINT,
    nic=MONEY,
)
NATIONAL_FORECAST_SCHEMA = build_schema(
    year_month=TEXT,
    actual_items=BIGINT,
    actual_nic=MONEY,
    actual_cpi=UNIT_COST,
    items_forecast=MONEY,
    items_lower=MONEY,
    items_upper=MONEY,
    nic_forecast=MONEY,
    nic_lower=MONEY,
    nic_upper=MONEY,
    cpi_forecast=UNIT_COST,
    cpi_lower=UNIT_COST,
    cpi_upper=UNIT_COST,
    is_forecast=BooleanType(),
)
REGIONAL_FORECAST_SCHEMA = concat_schemas(
    build_schema(region_id=BIGINT), NATIONAL_FORECAST_SCHEMA
)
CURRENT_FORECAST_SCHEMA = concat_schemas(
    build_schema(year_month=TEXT, fact_rows=BIGINT), NATIONAL_FORECAST_SCHEMA[1:]
)

DATES_SCHEMA = build_schema(
    date_id=BIGINT, year_month=TEXT, year=INT, month=INT, month_name=TEXT
)
REGIONS_SCHEMA = build_schema(region_id=BIGINT, region_name=TEXT)
DRUGS_SCHEMA = build_schema(drug_id=BIGINT, bnf_chemical_substance=TEXT)
PRESCRIPTIONS_SCHEMA = build_schema(
    prescription_id=BIGINT,
    date_id=BIGINT,
    region_id=BIGINT,
    drug_id=BIGINT,
    items=BIGINT,
    nic=MONEY,
)
PRESCRIPTIONS_WITH_LINEAGE_SCHEMA = concat_schemas(
    PRESCRIPTIONS_SCHEMA, build_schema(site=TEXT, filename=TEXT)
)
FORECASTS_SCHEMA = concat_schemas(
    build_schema(forecast_id=BIGINT), REGIONAL_FORECAST_SCHEMA
)

TABLE_SCHEMAS = {
    "portal_responses": PORTAL_RESPONSES_SCHEMA,
    "download_log": DOWNLOAD_LOG_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "prescribing_rows": PRESCRIBING_ROWS_SCHEMA,
    "substance_list": SUBSTANCE_LIST_SCHEMA,
    "dates": DATES_SCHEMA,
    "regions": REGIONS_SCHEMA,
    "drugs": DRUGS_SCHEMA,
    "prescriptions": PRESCRIPTIONS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
}

# Natural key columns of each warehouse table. Entries are in load order, with dimensions first.
NATURAL_KEYS = {
    "dates": ["year_month"],
    "regions": ["region_name"],
    "drugs": [SUBSTANCE],
    "prescriptions": ["date_id", "region_id", "drug_id"],
    "forecasts": ["region_id", "year_month"],
}
WAREHOUSE_TABLES = tuple(NATURAL_KEYS)
DIMENSION_TABLES = ("dates", "regions", "drugs")
ID_COLUMNS = {name: TABLE_SCHEMAS[name].names[0] for name in WAREHOUSE_TABLES}

# Region IDs are positive, so zero is reserved for the national rows of the forecast table.
NATIONAL_REGION_ID = 0
