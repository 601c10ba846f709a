"""Operations for preparing text corpora at scale: archives, mixing, joins on
similarity, filters, classifiers, language models, search and sharding.

Every operator is a function on DataFrames. The jobs of :mod:`celltally.llm.jobs`
apply them to the tables of a folder.
"""
