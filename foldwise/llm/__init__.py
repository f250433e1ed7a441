"""Text corpus preprocessing for language model training.

Nothing else in the library imports this subpackage. Its operators read only the specified columns,
so extra input columns never affect them, regardless of name. Filters return exactly their input
columns, and empty input produces empty output.
"""
