"""Batch jobs.

Each job is a function `job(spark, data_dir, ...)` that returns its result as a DataFrame. Jobs that write
tables take an `output_dir`, and jobs that classify reviews take a `model_dir`. The CLI exposes exactly
the jobs listed in each module's `__all__`.
"""
