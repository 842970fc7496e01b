"""Text preprocessing operators for language model training. The rest of the library doesn't depend on them.

Each operator takes DataFrames and the names of its input columns. Operators that add columns overwrite any
existing column with the same name and pass all other columns through unchanged.
Text offsets are zero-based code point indices with exclusive ends. See ``README.md`` in this folder for an overview.
"""
