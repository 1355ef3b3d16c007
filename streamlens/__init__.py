"""streamlens: Spark jobs for social-post streams and delimited text logs.

The package turns raw message-bus records into posts, routes control notices
and rejects, counts hashtags per batch or event-time window, identifies
languages with character n-gram profiles trained and scored on Spark, delivers
documents and wide-column cells without duplicates on replay, and aggregates
page-count and tree-inventory text files.

Layout:

* ``functions``  column expressions (JSON decoding, dates, tokens, grams, keys)
* ``sources``    readers for landed tables, text lines and language profiles
* ``operators``  DataFrame -> DataFrame transformations, batch and stream alike
* ``sinks``      replay-safe document index and keyed cell table
* ``streaming``  Structured Streaming jobs with checkpoints
* ``plans``      whole jobs over a folder of tables, one function per report
"""

__version__ = "0.1.0"
