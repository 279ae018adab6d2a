"""Structured Streaming versions of listing ingest, the missing-value profile and the
pricing of appraisal requests.

Every stream keeps its progress (offsets and operator state) in a checkpoint folder, so
a stopped job resumes where it left off. Outputs are written per micro-batch into a
folder named after the batch id with overwrite semantics, so a batch that is replayed
after a failure replaces its own earlier attempt instead of adding rows twice.
"""
