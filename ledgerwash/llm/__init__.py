"""Operators that prepare text corpora for language-model training.

Each module holds one operator: web archive assembly, sharding, tokenizing,
token counts, near-duplicate and repeated-passage removal, quality and
language filters, packing and nearest-neighbour search.  Nothing outside this
package depends on it.
"""
