"""Predicates that define business terms such as "car", "licensed" and "speeding" for all jobs.

String comparisons are case- and whitespace-sensitive. Per SQL semantics, nulls never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions import codes


def is_known(column: str, markers: Sequence[str] = codes.MISSING_MARKERS) -> Column:
    """Check that the column is neither null nor one of the missing-value ``markers``."""
    return ~F.col(column).isin(*markers)


def has_unit_nbr() -> Column:
    return F.isnotnull("unit_nbr")


# Predicates on the primary_person table.


def is_driver() -> Column:
    """Match drivers, including riders of two-wheelers."""
    return F.col("prsn_type_id").contains("DRIVER")


def is_male() -> Column:
    return F.col("prsn_gndr_id") == "MALE"


def is_female() -> Column:
    return F.col("prsn_gndr_id") == "FEMALE"


def has_age() -> Column:
    """Check that the age is in a valid range, excluding sentinel values such as 999."""
    return F.col("prsn_age").between(0, 120)


def is_killed() -> Column:
    """Match fatalities based on the person's death count, regardless of injury severity."""
    return F.col("death_cnt") == 1


def has_severity() -> Column:
    return F.col("prsn_injry_sev_id").isin(*codes.SEVERITIES)


def is_casualty() -> Column:
    """Match people who were killed or had an injury of any severity."""
    return F.col("prsn_injry_sev_id").isin(*codes.CASUALTY_SEVERITIES)


def is_seriously_injured() -> Column:
    """Match people who were incapacitated or killed."""
    return F.col("prsn_injry_sev_id").isin(*codes.SERIOUS_SEVERITIES)


def airbag_not_deployed() -> Column:
    return F.col("prsn_airbag_id") == "NOT DEPLOYED"


def is_belted() -> Column:
    return F.col("prsn_rest_id") == "BELTED"


def is_unbelted() -> Column:
    return F.col("prsn_rest_id") == "NONE"


def has_alcohol_test_result() -> Column:
    """Check that a positive or negative alcohol test result is recorded."""
    return F.col("prsn_alc_rslt_id").isin("Positive", "Negative")


def tested_positive() -> Column:
    return F.col("prsn_alc_rslt_id") == "Positive"


def has_valid_licence_class() -> Column:
    return F.col("drvr_lic_cls_id").isin(*codes.VALID_LICENCE_CLASSES)


def has_valid_licence_type() -> Column:
    return F.col("drvr_lic_type_id").isin(*codes.VALID_LICENCE_TYPES)


def is_unlicensed() -> Column:
    """Check that a licence type is recorded but is not valid for driving.

    Unlike the other predicates, this ignores case and surrounding spaces so that a formatting
    error does not flag a licensed driver as unlicensed.
    """
    normalized_type = F.upper(F.trim("drvr_lic_type_id"))
    return ~normalized_type.isin(*codes.MISSING_MARKERS, *codes.VALID_LICENCE_TYPES)


def has_zip() -> Column:
    """Check that the ZIP code is not null. Placeholder values also match."""
    return F.isnotnull("drvr_zip")


def has_valid_zip() -> Column:
    """Check that the ZIP code is exactly five digits."""
    return F.col("drvr_zip").rlike(r"\A[0-9]{5}\z")


# Predicates on the units table.


def is_two_wheeler() -> Column:
    return F.col("veh_body_styl_id").isin(*codes.TWO_WHEELER_STYLES)


def is_car() -> Column:
    return F.col("veh_body_styl_id").isin(*codes.CAR_STYLES)


def body_style_contains_car() -> Column:
    """Match body styles containing the substring CAR, including values such as CARGO HAULER."""
    return F.col("veh_body_styl_id").contains("CAR")


def has_body_style() -> Column:
    return is_known("veh_body_styl_id", codes.NOT_RECORDED)


def has_make() -> Column:
    return is_known("veh_make_id", codes.NOT_APPLICABLE)


def has_state() -> Column:
    return is_known("veh_lic_state_id", codes.NOT_APPLICABLE)


def has_full_vin() -> Column:
    return F.length("vin") == codes.VIN_LENGTH


def fled() -> Column:
    """Match units flagged as hit-and-run."""
    return F.col("veh_hnr_fl") == "Y"


def is_fatal_unit() -> Column:
    return F.col("death_cnt") > 0


def is_heavily_damaged() -> Column:
    """Check that either damage scale column is above level 4; the other may be null."""
    heavy_levels = codes.HEAVY_DAMAGE_SCALES
    return F.col("veh_dmag_scl_1_id").isin(*heavy_levels) | F.col(
        "veh_dmag_scl_2_id"
    ).isin(*heavy_levels)


def is_insured_with_heavy_damage() -> Column:
    """Match heavily damaged cars and pickups with any type of insurance recorded."""
    return (
        is_heavily_damaged()
        & is_known("fin_resp_type_id", codes.NOT_APPLICABLE)
        & F.col("veh_body_styl_id").isin(*codes.CAR_AND_PICKUP_STYLES)
    )


def is_uninsured_vehicle() -> Column:
    """Match uninsured vehicles. Requiring a body style excludes pedestrians (also uninsured)."""
    return has_body_style() & F.col("fin_resp_type_id").isin(*codes.NOT_APPLICABLE)


def factor_contains(keyword: str) -> Column:
    """Check that either contributing factor contains ``keyword``; the other may be null."""
    return F.col("contrib_factr_1_id").contains(keyword) | F.col(
        "contrib_factr_2_id"
    ).contains(keyword)


# Predicates on the charges table.


def is_speeding() -> Column:
    return F.col("charge").contains("SPEED")


# Predicates on the damages table.


def mentions_no_damage() -> Column:
    return F.col("damaged_property").contains("NO DAMAGE")


def reports_damage() -> Column:
    return (F.col("damaged_property") != "NONE") & ~mentions_no_damage()
