"""Preparation of training text: cleaning, duplicate removal, sharding and packing.

Each module holds one operator with its own general interface; ``queries``
applies them to stored tables.  Nothing else in the library imports this
subpackage.
"""
