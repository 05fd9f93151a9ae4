"""Preparing text corpora for language-model training.

Each module holds one operation on documents, pages or vectors:

* ``topk_search``      exact top-k inner products over norm-ordered blocks
* ``language_id``      word-level language labels and a document's language
* ``fingerprints``     consistent weighted sampling signatures
* ``packing``          few fixed-length token sequences from many documents
* ``html_extraction``  main text of web pages
* ``sharding``         stable shards by jump consistent hashing
* ``simhash``          near-duplicate classes by fingerprint distance
* ``repeated_text``    byte spans that repeat an earlier document
* ``source_mixing``    source shares brought to target weights
* ``line_quality``     document quality from labelled lines
* ``term_divergence``  how far the word use of a language's sources lies apart
* ``license_scan``     licence names and notices in documents
* ``target_sampling``  documents drawn towards the words of a target corpus

``crf``, ``components``, ``perfect_hash``, ``radix_ranks`` and ``common`` hold what several of them share, and
``jobs`` runs each operation on a folder of tables.  Nothing outside this
package imports it.
"""
