"""Jobs that apply operators to a directory of tables.

Every job is called as ``job(spark, data_dir, ...)`` and returns its main result. A job that takes
an ``out_dir`` publishes that result and its side outputs there, or in a new directory under
``spark.checkpoint.dir`` if none is given. Other jobs leave writing to the caller.

In labelling jobs, ``threshold`` is the confidence below which a label is flagged for review.
"""
