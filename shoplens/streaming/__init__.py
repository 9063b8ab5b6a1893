"""Structured Streaming jobs built from the batch operators.

Jobs with more than one output use ``foreachBatch``: the micro-batch is
parsed once and persisted, then each output is written with the batch's
key (see ``shoplens.sinks``), so a batch replayed after a failure replaces
its own rows. Progress lives in the checkpoint folder; a restarted job
continues after the last committed batch.
"""
