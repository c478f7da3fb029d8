"""Operators for preparing text corpora that train language models.

Each module holds one operator with its own general interface, and ``queries``
applies the operators to a folder of tables.  Nothing outside this subpackage
imports it.
"""
