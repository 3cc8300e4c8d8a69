"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole stored tables and returns one row per document, page or vector.

* ``tokens``      -- byte-pair token counts
* ``simhash``     -- near-duplicate documents by SimHash
* ``shards``      -- balanced shards through fixed virtual slots
* ``phrases``     -- benchmark passages found through a positional index
* ``vectors``     -- near-duplicate embeddings by an epsilon grid order join
* ``mixing``      -- weighted sampling of sources to word budgets
* ``warc``        -- deterministic WARC archives and their reader
* ``passages``    -- word passages repeated from earlier documents
* ``quality``     -- quality score by nearest labelled neighbours
* ``toxicity``    -- toxicity score by sparse logistic regression
* ``alignment``   -- which tokens of two tokenizers cover the same text
* ``edits``       -- fingerprints that stay close when a text is edited
* ``negatives``   -- hard negatives for training embeddings
"""
