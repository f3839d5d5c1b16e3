"""Reports, their intermediate stages, and runnable jobs.

Each stage is a pure function from a :class:`shoplens.sources.tables.Tables`
bundle (plus parameters) to a DataFrame. ``shoplens.plans.jobs`` wraps each
query as a job of ``(spark, data_dir)``.
"""
