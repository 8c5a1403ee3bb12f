"""Text preprocessing for LLM training: deduplication, filtering, mixing and tokenisation.

Operators take and return DataFrames. A documents table has an integer ``doc_id`` column and a
string ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- a null ``doc_id`` sorts after every other id;
- rows with the same id are distinguished by their text, and duplicate rows get identical results;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result. If they are passed through, any whose name collides with an
  output column is overwritten.

The rest of the package does not import this subpackage.
"""
