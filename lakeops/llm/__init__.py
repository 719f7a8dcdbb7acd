"""Operators that prepare web text for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame; ``queries`` applies them
to the tables of a data folder. Nothing else in the library imports this subpackage.
"""

from lakeops.session import ship_with_tasks

ship_with_tasks(__name__)
