"""The batch jobs. Each takes a session and a source, picks the cleaning that it needs, and returns its result.

A source is a folder of Parquet tables, paths of text files, or a store; see :mod:`kerbline.inputs`. Jobs with an
``output`` parameter write on the way, to a scratch folder if it is not given. Any other job is run from its source
to one CSV file by :meth:`kerbline.catalog.Job.export`, which is what the command line does.
"""
