"""Table schemas: column names and SQL types, in file order."""

from __future__ import annotations

from collections.abc import Mapping

# Natural keys for a crash, a unit (vehicle or pedestrian) and a person. No key is unique in the
# data, and only crash_id is never null.
CRASH_KEY = ("crash_id",)
UNIT_KEY = ("crash_id", "unit_nbr")
PERSON_KEY = ("crash_id", "unit_nbr", "prsn_nbr")

# High-cardinality column subsets to hash when deduplicating the wide tables.
DEDUP_HASH_COLUMNS = {"primary_person": PERSON_KEY, "units": UNIT_KEY}

COLUMNS: dict[str, dict[str, str]] = {
    "primary_person": {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "prsn_nbr": "int",
        "prsn_type_id": "string",
        "prsn_injry_sev_id": "string",
        "prsn_age": "int",
        "prsn_ethnicity_id": "string",
        "prsn_gndr_id": "string",
        "prsn_rest_id": "string",
        "prsn_airbag_id": "string",
        "prsn_alc_rslt_id": "string",
        "death_cnt": "int",
        "drvr_lic_type_id": "string",
        "drvr_lic_cls_id": "string",
        "drvr_zip": "string",
    },
    "units": {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "veh_hnr_fl": "string",
        "veh_lic_state_id": "string",
        "vin": "string",
        "veh_mod_year": "int",
        "veh_color_id": "string",
        "veh_make_id": "string",
        "veh_mod_id": "string",
        "veh_body_styl_id": "string",
        "fin_resp_type_id": "string",
        "veh_dmag_scl_1_id": "string",
        "veh_dmag_scl_2_id": "string",
        "contrib_factr_1_id": "string",
        "contrib_factr_2_id": "string",
        "tot_injry_cnt": "int",
        "death_cnt": "int",
    },
    "charges": {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "prsn_nbr": "int",
        "charge": "string",
        "charge_cat_id": "string",
        "citation_nbr": "string",
    },
    "damages": {"crash_id": "bigint", "damaged_property": "string"},
    "endorsements": {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "drvr_lic_endors_id": "string",
    },
    "restrictions": {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "drvr_lic_restric_id": "string",
    },
    "crash_reports": {
        "report_id": "bigint",
        "crash_id": "bigint",
        "entered_at": "timestamp_ntz",
        "crash_time": "timestamp_ntz",
        "road_id": "bigint",
        "east_m": "int",
        "north_m": "int",
    },
    "csv_lines": {
        "file_id": "bigint",
        "line_nbr": "int",
        "dataset": "string",
        "delivered_at": "timestamp_ntz",
        "line_text": "string",
    },
}

# The tables that arrive as CSV files and feed the ten analyses.
DATASETS = ("primary_person", "units", "charges", "damages")
CRASH_TABLES = (*DATASETS, "endorsements", "restrictions")

# The table with one row per line of every delivered CSV file.
DELIVERY_LOG = "csv_lines"

# The table with one row per initial or corrected report of a crash's time and location.
REPORTS = "crash_reports"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
