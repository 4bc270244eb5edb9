"""Study jobs: each composes operators into one named result table.

Every public job takes ``(spark, data_dir)``, reads the study tables under
``data_dir`` and returns a DataFrame; the building blocks underneath take
DataFrames so they can run on any table of the same shape.
"""
