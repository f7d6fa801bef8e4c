"""End-to-end jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also write tables or models save them to the output folder ``keep``. If it is omitted, they use the
shared scratch space, which exists for the lifetime of the application.
"""
