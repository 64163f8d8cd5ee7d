"""Jobs: each one reads the stored tables under a data folder, composes the
operators into one DataFrame plan, performs the saving and reporting steps its
output calls for, and returns the result DataFrame.

Every job function has the signature ``job(spark, data_dir, ...)``; the optional
keyword arguments are the analysis period and the calculation options.
"""
