"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or vectors) with
its own interface, and one ready query ``<name>_at(spark, folder)`` that
applies it to the tables in ``folder``:

=======================  =====================================================
``simhash``              near-duplicate groups from SimHash fingerprints
``sharding``             training shards of equal size from indivisible groups
``secret_scan``          secrets by pattern and by character entropy
``toxicity``             toxicity scores from a learned, weighted lexicon
``vector_search``        exact nearest vectors by inner product
``decontamination``      passages that documents share with benchmark items
``packing``              training sequences of fixed length with little padding
``token_records``        token ids in checksummed binary record files
``quality``              quality scores from a factorisation machine
``token_counts``         token counts without encoding
``mixing``               documents taken from each source to match target weights
``clustering``           clusters of vectors around moving centroids
``spelling``             spelling variants of the corpus's words
=======================  =====================================================
"""
