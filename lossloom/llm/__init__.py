"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, tokenize.

Row-wise operators return their input with result columns added. An input column with the same name
as a result column is overwritten; no other column names can collide. See ``README.md`` in this
package for an overview.
"""
