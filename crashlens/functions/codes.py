"""Code values used by the analyses, exactly as they appear in the police records."""

# Placeholders for missing values. Different analyses exclude different sets.
NOT_APPLICABLE = ("NA",)
NOT_RECORDED = ("NA", "UNKNOWN")
MISSING_MARKERS = ("", "NA", "UNKNOWN")

# Two-wheeler body styles.
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Car body styles. The analysis of heavily damaged insured cars also includes pickups.
CAR_STYLES = (
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "POLICE CAR/TRUCK",
    "SPORT UTILITY VEHICLE",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
    "VAN",
)
CAR_AND_PICKUP_STYLES = (*CAR_STYLES, "PICKUP")

# Licence classes and licence types that entitle a person to drive.
VALID_LICENCE_CLASSES = (
    "CLASS A",
    "CLASS B",
    "CLASS C",
    "CLASS M",
    "CLASS A AND M",
    "CLASS B AND M",
    "CLASS C AND M",
)
VALID_LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Injury severities, ordered from most to least severe.
SERIOUS_SEVERITIES = ("KILLED", "INCAPACITATING INJURY")
CASUALTY_SEVERITIES = (
    "KILLED",
    "INCAPACITATING INJURY",
    "NON-INCAPACITATING INJURY",
    "POSSIBLE INJURY",
)
SEVERITIES = (*CASUALTY_SEVERITIES, "NOT INJURED")

# Damage levels above 4.
HEAVY_DAMAGE_SCALES = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Length of a complete vehicle identification number (VIN).
VIN_LENGTH = 17
