"""Structured Streaming jobs that keep the stored tables current as landed
provider pages arrive.  Each micro-batch applies the batch merges and writes
every state table as a new Parquet snapshot named by the batch id, so a retried
batch rewrites the same snapshot and a restart resumes from the checkpoint."""
