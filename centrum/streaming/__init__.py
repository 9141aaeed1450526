"""Structured Streaming jobs over tables that grow as files arrive.

Each job reads a table folder as a file stream, checkpoints its progress in
the session's shared checkpoint folder and keeps a result table current
after every micro-batch.  Stateless parts use the exactly-once file sink or
batch-id keyed writes; aggregates use Structured Streaming state where it
fits and otherwise merge into snapshot tables keyed by batch id, so a batch
replayed after a restart is never counted twice.
"""
