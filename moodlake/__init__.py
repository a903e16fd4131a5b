"""moodlake: lexicon-based emotion scoring of social posts on Spark.

Posts arrive as JSON messages on per-project topics and as uploaded CSV
files.  The library parses them, normalises their text (tokens, stop
words, Porter stems, noun lemmas), scores every post against a
word-emotion lexicon and keeps raw rows and scores in keyed tables, in
batch and as Structured Streaming jobs.  Every step is a
``DataFrame -> DataFrame`` function so the same code runs in a batch job
and inside ``foreachBatch``.
"""

EMOTIONS = (
    # The ten emotion columns of the word-emotion lexicon, in column order.
    "anger", "anticipation", "disgust", "fear", "joy",
    "negative", "positive", "sadness", "surprise", "trust",
)

__all__ = ["EMOTIONS"]
