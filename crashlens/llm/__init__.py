"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames: line deduplication, nearest
neighbours, benchmark decontamination, SentencePiece encoding, SimHash near
duplicates, token-id files, url rules, WARC archives, removal of repeated spans by
bytes or by words, language identification, filter audits and lexical search. :mod:`crashlens.llm.queries` applies each of them to
the tables of one folder.

Functions that run on the executors travel there by value, so a job works even
where only the driver can import this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
