"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and the query that applies it
to the whole `documents` or `pages` table. Operators select the columns they need, so
further columns of a table, whatever their names, neither disturb them nor get lost in
the stages that filter documents.
"""
