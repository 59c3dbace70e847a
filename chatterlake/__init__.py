"""chatterlake: a Spark-native pipeline for sentiment analysis of social-media discussions.

Landed API responses of a forum platform (Reddit-style) and a video platform are turned into
post and comment tables, comments are cleaned, labelled with a language and a sentiment (using
the parent comment as context), and loaded into a Parquet star schema, either as a backfill or
incrementally with Structured Streaming.

Every public function is a ``DataFrame -> DataFrame`` or ``Column -> Column`` transformation; I/O
happens only in :mod:`chatterlake.sources` (reading landed tables) and
:mod:`chatterlake.plans.warehouse` (writing and reading the star schema).
"""

__all__ = ["catalog"]
