"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
read only the columns they reference, so extra columns never cause conflicts, regardless of their
names. The rest of the library does not depend on this package.
"""

from tiergate.session import register_pickle_by_value

register_pickle_by_value(__name__)
