"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column (for pages: ``page_id``, ``url``
and ``html``), and all handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are never truncated.
- The id uniquely identifies a document. For duplicate ids, the row whose text sorts first is kept. Rows with a null
  id cannot be referenced and are dropped with a warning.
- Other columns are never read and may have any name.
- Empty input produces an empty result with the usual schema.

Intermediate results are checkpointed as tables under ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its in-flight tasks.
"""
