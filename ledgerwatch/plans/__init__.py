"""Runnable jobs.

Every job takes a Spark session and ``data_dir``, the source table directory, and returns a
DataFrame. Source tables are never modified. Jobs that write also take
``output_dir``, the lake path. They see rows loaded there by earlier jobs, and reruns
resume from the stored state. If ``output_dir`` is omitted, they use a new directory under
``spark.checkpoint.dir``. To give any other job access to a lake or the database, pass a
:class:`ledgerwatch.sources.dataset.Stores` as ``data_dir``.
"""
