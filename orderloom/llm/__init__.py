"""Text preprocessing for language model training: filtering, deduplication and tokenization.

See this package's ``README.md`` for the operators. The rest of the library does not depend on them.
"""
