"""Deliberately corrupted synthetic tables that cover edge cases rarely seen in realistic data."""

import random
from datetime import datetime, timedelta

from crashlens.functions import codes
from crashlens.sources.schemas import COLUMNS, CRASH_TABLES, DATASETS
from tests.support import format_csv_row, delivery, format_csv_header, make_unit

HOT_CRASH_ID = 6_999_999_999
MISSING_VALUES = [None, None, "", "NA", "UNKNOWN"]
DAMAGE_SCALES = [*codes.HEAVY_DAMAGE_SCALES, "DAMAGED 4", "NO DAMAGE"]
CONTRIBUTING_FACTORS = [
    "IMPAIRED - ALCOHOL",
    "ALCOHOL SUSPECTED",
    "SPEED TOO HIGH",
    "DROWSY",
    "ANIMAL, LOOSE",
]
DAMAGED_PROPERTIES = [
    "NO DAMAGE",
    "GATE - NO DAMAGE",
    "NONE",
    '8" PIPE',
    "KERB, BENT",
    "FAÇADE",
]
VINS = [
    *(
        f"{prefix}TESTVIN{infix}0000000{suffix}"
        for prefix in "AÄ😀"
        for infix in "xX "
        for suffix in "12"
    ),
    *(f"{number * 7_919_113:017d}" for number in range(250)),
    "0",
    "TESTVIN0123456789X",
]

VALUES_BY_COLUMN = {
    "unit_nbr": [1, 1, 2, 2, 3],
    "prsn_nbr": [1, 1, 2, 3],
    "prsn_type_id": ["DRIVER", "DRIVER", "DRIVER OF TWO-WHEELER", "PASSENGER"],
    "prsn_injry_sev_id": list(codes.SEVERITIES),
    "prsn_age": [-1, 0, 17, 34, 35, 68, 120, 121, 999],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", "GROUP C"],
    "prsn_gndr_id": ["MALE", "MALE", "MALE", "FEMALE"],
    "prsn_rest_id": ["NONE", "BELTED"],
    "prsn_airbag_id": ["NOT DEPLOYED", "NOT DEPLOYED", "DEPLOYED, FRONT"],
    "prsn_alc_rslt_id": ["Positive", "Negative"],
    "death_cnt": [0, 0, 1, 1, 2],
    "drvr_lic_type_id": [*codes.VALID_LICENCE_TYPES, "LAPSED DRIVER LICENSE"],
    "drvr_lic_cls_id": [*codes.VALID_LICENCE_CLASSES, "CLASS C LEARNER"],
    "drvr_zip": [f"0{number}" for number in range(7050, 7058)] + ["7051", "０７０５１"],
    "veh_hnr_fl": ["Y", "N"],
    "veh_lic_state_id": ["QA"] * 10 + [f"S{number}" for number in range(30)],
    "vin": VINS,
    "veh_mod_year": [2001, 2020, 9999],
    "veh_color_id": [f"COLOR {number}" for number in range(12)],
    "veh_make_id": ["ŽELVA", "ACME, LTD", "O'MAKE", "ZED", "ALPHA", "BETA", "～", "😀"],
    "veh_mod_id": ["ONE", "TWO", "THREE"],
    "veh_body_styl_id": [
        *codes.CAR_AND_PICKUP_STYLES,
        *codes.TWO_WHEELER_STYLES,
        "CARGO HAULER",
        "MOTORCYCLE WITH SIDE SEAT",
        "MISC  (SEE NOTES)",
    ],
    "fin_resp_type_id": ["POLICY ON FILE"],
    "veh_dmag_scl_1_id": DAMAGE_SCALES,
    "veh_dmag_scl_2_id": DAMAGE_SCALES,
    "contrib_factr_1_id": CONTRIBUTING_FACTORS,
    "contrib_factr_2_id": CONTRIBUTING_FACTORS,
    "tot_injry_cnt": [0, 0, 0, 1, 2, 2**31 - 1],
    "charge": [
        "SPEEDING",
        "SPEEDNG",
        "OVERSPEED, WORK AREA",
        'RAN "STOP" SIGN',
        "§12",
        "NO COVER",
    ],
    "charge_cat_id": ["SPEED", "COVER", None],
    "citation_nbr": ["007", "7", "0042"],
    "damaged_property": DAMAGED_PROPERTIES,
    "drvr_lic_endors_id": ["NONE", "TANK"],
    "drvr_lic_restric_id": ["NONE", "LENSES"],
}

ROWS_PER_TABLE = {"primary_person": 600, "units": 400, "damages": 150}
EDGE_CASE_CRASH_IDS = [
    "",
    '""',
    "NA",
    "1.0",
    " 5",
    "5 ",
    "+5",
    "-5",
    '"5"',
    "005",
    "1e3",
    "9" * 20,
    "５",
]


def generate_messy_tables(seed):
    """Generate rows for all tables, with duplicate keys and about a third skewed to one crash ID."""
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(rng, name, ROWS_PER_TABLE.get(name, 300))
        for name in CRASH_TABLES
    }
    for crash_id, vins in enumerate(
        [VINS[:2], VINS[:3], VINS[1::-1], VINS[:2] * 2], start=900
    ):
        tables["units"] += [
            make_unit(crash_id, unit_nbr, vin=vin) for unit_nbr, vin in enumerate(vins)
        ]

    delivery_log = delivery(1, "weather", ["1,RAIN"], header="CRASH_ID,SKY")
    for dataset_index, dataset in enumerate(DATASETS):
        valid_header = format_csv_header(dataset)
        headers = [
            valid_header,
            valid_header.lower(),
            f"{valid_header},É,,É",
            valid_header.partition(",")[2],
            "",
        ]
        for header_index, header in enumerate(headers):
            lines = _lines(rng, dataset, tables[dataset]) if header else []
            file_id = 100 * (dataset_index + 1) + header_index
            delivery_log += delivery(file_id, dataset, lines, rng.randint(1, 2), header)
    rng.shuffle(delivery_log)
    return {
        **tables,
        "csv_lines": delivery_log,
        "crash_reports": _generate_reports(rng),
    }


def _generate_reports(rng):
    rows = []
    for report_id in range(900):
        day_offset = rng.choice([0, 0, 0, 1, 31, 365, 400])
        minutes = 20 * rng.randrange(72)
        crash_time = datetime(2022, 1, 31) + timedelta(days=day_offset, minutes=minutes)
        east, north = rng.choice(
            [(0, 0), (130, 0), (5950, -40), (7000, 1500), (2**31 - 200, 9)]
        )
        values = {
            "crash_time": rng.choice([*[crash_time] * 12, datetime(1970, 1, 1)]),
            "road_id": rng.choice([1, 1, 1, 2, 3]),
            "east_m": east + rng.choice([0, 10 * rng.randint(-12, 12)]),
            "north_m": north + rng.choice([0, 10 * rng.randint(-12, 12)]),
        }
        rows.append(
            {
                "report_id": report_id,
                "crash_id": (
                    HOT_CRASH_ID if rng.random() < 1 / 3 else rng.randint(0, 400)
                ),
                "entered_at": crash_time
                + timedelta(hours=rng.choice([-1, 0, 5, 5, 336, 337])),
                **{
                    column: value
                    for column, value in values.items()
                    if rng.random() > 0.05
                },
            }
        )
    return rows + rng.choices(rows, k=100)


def _generate_rows(rng, name, count):
    rows = [
        {
            column: _generate_value(rng, column, data_type)
            for column, data_type in COLUMNS[name].items()
        }
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 5)


def _generate_value(rng, column, data_type):
    if column == "crash_id":
        return HOT_CRASH_ID if rng.random() < 1 / 3 else rng.randint(-3, 90)
    if rng.random() < 0.15:
        return rng.choice(MISSING_VALUES) if data_type == "string" else None
    value = rng.choice(VALUES_BY_COLUMN[column])
    if isinstance(value, str) and rng.random() < 0.06:
        return rng.choice([value.lower(), f" {value}", f"{value} "])
    return value


def _lines(rng, dataset, existing_rows):
    valid_lines = [
        format_csv_row(dataset, row)
        for row in _generate_rows(rng, dataset, 40) + rng.sample(existing_rows, 8)
    ]
    lines_without_id = [line.partition(",")[2] for line in valid_lines]
    edge_case_id_lines = [
        f"{crash_id},{rng.choice(lines_without_id)}" for crash_id in EDGE_CASE_CRASH_IDS
    ]
    overflow_line = f"5,{2**31},{lines_without_id[0].partition(',')[2]}"
    malformed_lines = ["", "-- PAGE BREAK --", "5", f"{valid_lines[0]},"]
    return [
        *valid_lines,
        *edge_case_id_lines,
        overflow_line,
        *malformed_lines,
        f"1000,{lines_without_id[1]}",
    ]
