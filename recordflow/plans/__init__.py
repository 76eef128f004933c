"""End-to-end jobs over a data folder of input tables.

Every job function takes the Spark session and the folder holding the input
tables (``<folder>/<table>.parquet``), and returns a DataFrame. Jobs that
write files take an ``out`` folder; without one they write to a new folder
under the session's checkpoint folder.
"""
