"""Structured Streaming jobs that keep the batch results up to date as fill files arrive.

They use the same operators as the batch jobs. None uses a watermark, because fills can arrive weeks
late and must still be included. Running totals therefore stay in the on-disk state store
indefinitely.

Each job resumes from a checkpoint under its output folder. Running totals are upserted by key, so
replaying a micro-batch after a failure is idempotent.
"""
