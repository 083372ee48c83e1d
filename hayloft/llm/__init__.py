"""Operators that prepare a text corpus for language model training.

Operators take `docs`, a DataFrame with `doc_id` and `text` columns. Functions named `with_...`
preserve all input rows and columns and add result columns, overwriting any with the same name.
Other functions read only their documented columns and ignore the rest.

Nothing else in the library imports this package.
"""
