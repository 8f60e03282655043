"""Demographic groupings used in reports. Each expression is null if the value is unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond

AGE_BAND_YEARS = 10
LAST_AGE_BAND = 80


def age_from() -> Column:
    """Return the lower bound of the age band (0, 10, 20, ...). The last band is open-ended."""
    age = F.col("prsn_age")
    return F.when(
        cond.has_age(), F.least(age - age % AGE_BAND_YEARS, F.lit(LAST_AGE_BAND))
    )


def gender() -> Column:
    """Return the person's gender if it is ``MALE`` or ``FEMALE``, otherwise null."""
    return F.when(cond.is_male() | cond.is_female(), F.col("prsn_gndr_id"))
