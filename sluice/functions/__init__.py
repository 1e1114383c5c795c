"""Column functions built from Spark expressions: dates, totals, unit conversion."""
