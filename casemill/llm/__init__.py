"""Training data preparation for language models.

Each operator is a module that takes and returns DataFrames. ``jobs`` applies them to the input
tables, and ``python -m casemill.llm`` runs those jobs. Nothing else in the library imports this
package.
"""
