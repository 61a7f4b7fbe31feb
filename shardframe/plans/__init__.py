"""Named jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the input tables as
``<name>.parquet`` and returns a DataFrame. Jobs that store layouts, tables or
reports write them under a fresh folder of the session's checkpoint directory and
return DataFrames that read those outputs back.
"""
