"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, ...) and a query function taking (spark, data_dir) that runs it with
its production settings:

* ``packing``      documents into fixed-length token sequences
* ``personal``     personal data spans
* ``quality``      line-level quality model, document scores
* ``sharding``     stable placement on a region / rack / shard tree
* ``token_counts`` token counts under a unigram segmentation
* ``mixing``       interleaving of sources at target weights
* ``exact_dedup``  exact copies up to white space
* ``language``     language identification
* ``versions``     fingerprints that tell two versions of a text apart
* ``simhash``      near copies by fingerprint distance
* ``divergence``   word use of each source against the others and its language
* ``filter_audit`` what text filters remove in every order, kept up to date as files arrive
* ``vector_copies`` near copies among embedding vectors, by exact search

A missing text counts as an empty one everywhere. Operators read only the
columns they name, so further columns, whatever they are called, do no harm.
"""
