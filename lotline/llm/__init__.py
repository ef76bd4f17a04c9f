"""Text corpus preprocessing for language model training.

Each module implements one operator as DataFrame functions; ``jobs`` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""
