"""Structured Streaming forms of the jobs: landing-folder sources, keyed running
state, batch-by-batch table merges and watermark-driven window counts.

Every query takes an explicit checkpoint location, so a stopped query resumes
where it stopped; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that overwrite a folder named by the batch id, which
makes a retried batch harmless.
"""
