"""gridlens: sensor-telemetry analytics on Spark.

Readings from grid meters (voltage, current, temperature, power factor,
frequency) are validated, stored by hour, scored against each meter's
one-hour baseline, rolled up hourly and daily, and served to dashboards.
Every job is a DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
