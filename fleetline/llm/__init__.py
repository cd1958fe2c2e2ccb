"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function on DataFrames and a named query
of ``(spark, data_folder)`` that applies it to a whole table.  Modules of this
package import general helpers from the rest of the library; nothing outside
imports this package.
"""
