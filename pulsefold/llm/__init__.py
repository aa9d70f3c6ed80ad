"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Operators that return a Column depend only on the input text. Those that return a DataFrame read
  only the columns named in their docstring, so other columns cannot collide with internal ones.
- Each input row produces one result, even if IDs are null or duplicated.
- Texts are processed whole, so a task needs a few times the size of its longest text in memory.
"""
