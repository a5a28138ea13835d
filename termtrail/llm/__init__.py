"""Operators that turn a web crawl into training data for language models.

=====================  ==========================================================================
``url_filter``         URL filtering with allow and block rules indexed by their rarest tokens
``language_id``        language identification from a page's text, markup, URL and host
``quality``            quality filtering with a conditional random field over document lines
``secret_scan``        credential detection by keyword, pattern and checksum
``exact_dedup``        exact deduplication, with hot keys resolved before the shuffle
``near_dedup``         near deduplication with tensored MinHash bands and pair verification
``language_model``     text likelihood scoring with a hidden Markov model of the corpus
``neighbours``         maximum inner product search over embeddings by collision counting
``mixing``             source interleaving to target weights by proportionate-fair scheduling
``tokenizing``         SentencePiece encoding (streaming Viterbi search) and decoding
=====================  ==========================================================================

``queries`` applies each operator to a folder of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

from termtrail import errors

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
