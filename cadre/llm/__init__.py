"""Text preprocessing for LLM training: filtering, deduplication, mixing, tokenization and sharding.

Except for the URL filter and hard-negative mining, every operator takes a DataFrame with a long
``doc_id`` column and a string ``text`` column. Unless an operator's docstring says otherwise, edge
cases are handled as follows:

- Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return. Null
  text is treated as an empty string. Text is never truncated.
- Each input row produces one output row, so duplicates are preserved. Rows with the same ID but
  different text are each processed using their own text. Null IDs are preserved and sort last.
- Extra columns are ignored regardless of name, or passed through by functions returning documents.
- Empty input produces an empty result with the same output schema.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
