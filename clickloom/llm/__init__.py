"""Preparation of text corpora for language-model training.

Provides filtering, three deduplication methods, tokenization, chat formatting and sequence packing.
Nothing else in the library depends on this package.
"""

from clickloom.shipping import register_module_by_value

register_module_by_value(__name__)
