"""Jobs: load the store tables of a folder and run one operator with its defaults.

Every job has the signature ``job(spark, folder) -> DataFrame`` so that a
scheduler, a notebook or a test can run it by name over any table folder.
"""
