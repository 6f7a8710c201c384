"""End-to-end jobs.  Each takes ``(spark, base)``, where ``base`` is the folder
holding the tables, and returns the job's result as a DataFrame."""
