"""Structured Streaming jobs over the event topic.

All stateful work is either Spark's own checkpointed state (deduplication,
streaming aggregations) or a keyed change log written per micro-batch by
``foreachBatch`` into ``batch_id=N`` folders.  Overwriting a batch's own
folder makes a replayed batch a no-op, and the query checkpoint makes a
restart resume after the last committed batch.
"""
