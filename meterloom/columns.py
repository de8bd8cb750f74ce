"""Column names shared across tables.

A *series* is a DataFrame with one row per key and clock hour: the key columns (``PLANT_KEYS`` or
``MACHINE_KEYS``), the start of the hour as ``dt`` and the load in kW as ``hourly_pow``. Regardless
of a meter's sampling rate, its series has at most 8,784 rows per year, so window functions and
grouped tasks can safely partition by series.
"""

from collections.abc import Sequence

Keys = Sequence[str]

PLANT_KEYS = ("plant_id",)
MACHINE_KEYS = ("plant_id", "equipment")

MEASURES = (
    "voltage_r",
    "voltage_s",
    "voltage_t",
    "current_r",
    "current_s",
    "current_t",
    "power_factor_r",
    "power_factor_s",
    "power_factor_t",
    "active_power",
    "reactive_power_lagging",
)

# Measures that correlate with active power and are therefore aggregated alongside it.
COVARIATES = ("current_r", "current_s", "current_t", "reactive_power_lagging")

# Maps the headers in the meters' CSV exports to table column names.
EXPORT_HEADERS = {
    "module(equipment)": "equipment",
    "localtime": "local_time",
    "operation": "operation",
    "voltageR": "voltage_r",
    "voltageS": "voltage_s",
    "voltageT": "voltage_t",
    "currentR": "current_r",
    "currentS": "current_s",
    "currentT": "current_t",
    "powerFactorR": "power_factor_r",
    "powerFactorS": "power_factor_s",
    "powerFactorT": "power_factor_t",
    "activePower": "active_power",
    "reactivePowerLagging": "reactive_power_lagging",
}
REQUIRED_HEADERS = ("module(equipment)", "localtime", "activePower")
