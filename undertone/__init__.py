"""PySpark sentiment analytics for short texts, in batch and streaming."""

import sys

from pyspark import cloudpickle

from undertone.operators.counts import window_counts
from undertone.operators.preprocess import preprocess
from undertone.operators.scorers import python_scorer
from undertone.operators.scoring import label_messages, label_texts, labelled_posts
from undertone.operators.word_lists import WordLists
from undertone.sources.archive import read_archive, watch_archive
from undertone.sources.topics import read_topics
from undertone.streaming.counting import start_counting
from undertone.streaming.schedule import Schedule
from undertone.streaming.scoring import start_scoring

__all__ = [
    "Schedule",
    "WordLists",
    "label_messages",
    "label_texts",
    "labelled_posts",
    "preprocess",
    "python_scorer",
    "read_archive",
    "read_topics",
    "start_counting",
    "start_scoring",
    "watch_archive",
    "window_counts",
]

# Pickle this package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
