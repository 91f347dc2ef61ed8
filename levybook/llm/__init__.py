"""Text corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and encoding.

Nothing else in levybook depends on this package.
"""

from levybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
