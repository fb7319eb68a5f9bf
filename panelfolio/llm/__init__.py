"""Text corpus preparation for language model training: filter, deduplicate, scrub, mix and encode.

The rest of the library does not depend on this subpackage. Each module provides one operator, whose
docstrings describe how nulls, empty texts, ties and duplicate rows are handled.
"""
