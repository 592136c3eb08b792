"""Operators that prepare a text corpus for training language models."""

from crawlframe.shipping import ship_by_value

# Tasks get this package's code by value, so executors need no installed copy.
ship_by_value(__name__)
