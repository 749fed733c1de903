"""eodspark: end-of-day equity and derivatives analytics as Spark DataFrame jobs."""
