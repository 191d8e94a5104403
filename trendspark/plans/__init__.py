"""Jobs: each reads the tables of a data folder and returns its result.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
publish something (a table, a text export, a topic) write it below
``out_dir`` when given, otherwise below the session's shared checkpoint
folder, and return what they wrote.
"""
