"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Operators take and return DataFrames. They read only their documented columns, so extra columns
can have any name. Operators that filter or upsample documents return the rows unchanged.
``queries`` applies each operator to the stored tables.
"""
