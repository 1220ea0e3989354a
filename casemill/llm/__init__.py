"""Operators that turn raw pages and documents into training data for language models.

All operators follow these conventions and document their own edge cases:

- Column names are passed as arguments. A report returns the ID column plus its own output columns and ignores the
  rest. A filter (``drop_...``, ``redact_...``) returns its input columns. Other input columns therefore cannot
  collide with an operator's own.
- Null text is treated as empty, text is never truncated, and empty input gives an empty result with the usual schema.
- Intermediate tables are checkpointed under ``spark.checkpoint.dir``, so losing an executor only reruns its
  in-flight tasks.
"""
