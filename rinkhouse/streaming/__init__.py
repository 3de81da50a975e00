"""Structured Streaming jobs.

Feed rows can be duplicated or arrive days late, and none may be dropped, so the jobs don't use watermarks.
Results are independent of arrival order, batch boundaries and restarts.

Each job has two entry points. One takes a warehouse and input streams and returns an unstarted `StreamJob`.
The other, named after the job, takes `(spark, data_dir)`, replays the recorded feed with a restart partway
through, and returns the final table.
"""
