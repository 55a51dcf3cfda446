"""Business constants and thresholds shared by quality checks, marts and test data."""

from datetime import datetime

# The factory's lot statuses and standard rejection reasons.
APPROVED = "Aprovado"
REJECTED = "Rejeitado"
ACIDITY = "Acidez"
TEMPERATURE = "Temperatura"
CONTAMINATION = "Contaminação"
LOW_VOLUME = "Volume Insuficiente"

# Acceptable milk quality ranges, inclusive.
MIN_TEMPERATURE_C = 2.0
MAX_TEMPERATURE_C = 6.0
MIN_PH = 6.6
MAX_PH = 6.8
TARGET_PH = 6.7

# Defaults for missing values.
DEFAULT_TEMPERATURE_C = 4.0
DEFAULT_STATE = "MG"

# Standard tank sizes and the exclusive upper bound on a farm's daily output, in litres.
TANK_SIZES_L = (5000, 10000, 15000)
FARM_CAPACITY_LIMIT_L = 15000

# Regex patterns for Mercosul licence plates and pickup IDs.
PLATE_PATTERN = "[A-Z]{3}[0-9][A-Z][0-9]{2}"
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# Date range of the standard extract. Jobs never read the system clock, so runs are reproducible.
EXTRACT_STARTS_AT = datetime(2025, 1, 1)
EXTRACT_TAKEN_AT = datetime(2025, 4, 1)
