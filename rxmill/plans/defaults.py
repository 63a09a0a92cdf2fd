"""Default parameter values for the named queries."""

DRUG = "Zorvaline hydrochloride"

# Years covered by the warehouse; growth metrics compare the first with the last.
WAREHOUSE_YEARS = (2021, 2022, 2023, 2024, 2025)
BASE_YEAR = 2021
TARGET_YEAR = 2025
PRICE_BREAK_YEAR = 2022

# The raw extract extends into one more year and uses uppercase region names.
EXTRACT_YEARS = (*WAREHOUSE_YEARS, 2026)
STUDY_YEAR = 2024
RAW_REGION = "NORTH VELMARK"
RAW_REGIONS = (RAW_REGION, "KESTRANE", "DRUMMEL-OSK", "TARROWMERE")
