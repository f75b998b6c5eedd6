"""Text corpus preprocessing for language model training.

The operators clean, deduplicate, mix, format, pack and shard documents. Each reads only its documented columns, so
extra columns never affect the result, regardless of their names. ``queries`` binds the operators to a directory of
input tables. Nothing else in the library depends on this package.
"""
