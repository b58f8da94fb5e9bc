"""Operators that turn a raw document corpus into training data.

Every operator takes a DataFrame of documents (an id column and a text column,
any other columns welcome) and returns a DataFrame; none collects documents on
the driver.  The functions that take ``(spark, tables_dir)`` apply an operator
to the whole ``documents`` table of that folder.
"""
