"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operation; ``queries`` applies them to a folder of
tables. Rows stay in Spark; Python runs inside tasks on Arrow batches.

* ``mixing``       choose documents so that sources reach target weights
* ``line_dedup``   drop lines repeated across documents, reversibly
* ``language_id``  learn and predict the language of documents
* ``near_dedup``   group near-duplicate documents
* ``token_files``  write and read token ids as ORC files
* ``packing``      pack documents into training sequences
* ``vector_search``  exact nearest vectors by inner product
* ``secret_scan``  find credentials in text
* ``exact_dedup``  find equal documents against an index of known ones
* ``warc``         derive metadata and plain-text records from web responses
"""
