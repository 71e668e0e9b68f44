"""Update tables incrementally with Structured Streaming as files arrive.

Each job streams one input table and returns its output table once all available data is processed. It
checkpoints to ``out_dir``, so the next call resumes from there. Set ``every`` to a trigger interval, such as
'5 minutes', to keep it running instead. ``files_per_batch`` limits the micro-batch size. Late rows are never
dropped, and the result does not depend on row order or batch boundaries.
"""
