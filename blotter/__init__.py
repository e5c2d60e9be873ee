"""blotter: Spark-native analytics for public-safety incident records.

The package profiles and cleans raw incident exports, models them as a star
schema, answers descriptive, diagnostic and resource-planning reports, builds
dashboard extracts, trains the crime-type classifier and the daily volume
forecaster, and finds density hotspots. Every job is a DataFrame plan that
Spark distributes; nothing is gathered onto the driver.
"""

__all__ = ["rules"]
