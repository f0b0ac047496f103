"""Preparing text corpora for language-model training.

Operators over ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``conversations`` (conv_id, turn, role, text). Each module holds one operator with
a general interface and, at its end, the job that applies it to a whole table:

* ``token_counts``     tokens per document under a unigram vocabulary, without making the tokens
* ``url_filter``       allow / block verdicts for page addresses from a rule list
* ``language_mix``     the languages mixed in a document, and their shares
* ``piece_codec``      SentencePiece models run by the ``tokenizers`` library
* ``fertility``        text quality rules, most of them on how well a public vocabulary fits
* ``packing``          documents packed into training sequences of a fixed length
* ``minhash``          short fingerprints whose likeness estimates shared word shingles
* ``preferences``      chosen / rejected conversations formatted for preference training
* ``simhash``          near-duplicate groups by SimHash bit distance
* ``warc``             WARC archives: writing with revisit records, reading with salvage
* ``source_audit``     how far the sources of a language differ in their choice of words
* ``near_copies``      near-duplicate groups by shared word shingles
* ``vector_codes``     vectors compressed to short codes

Tokenizer files are read where the job is started and travel to the executors with the task,
so they need not exist there.
"""
