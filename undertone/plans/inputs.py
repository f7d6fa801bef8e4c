"""Input datasets shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators.preprocess import clean_texts, decode
from undertone.operators.scorer_audits import judged_messages
from undertone.operators.scoring import label_messages, labelled_posts
from undertone.operators.spelling import find_corrections, count_words
from undertone.operators.word_lists import WordLists
from undertone.sources.tables import read_table, stream_table


class JobInputs:
    """The tables and word lists in a data folder. Tables are read as streams if ``streaming`` is set."""

    def __init__(self, spark: SparkSession, data_dir: str, *, streaming: bool = False):
        self._spark, self._data_dir = spark, data_dir
        self._read = stream_table if streaming else read_table
        self.lists = WordLists.read(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table, partitioned across all cores to parallelize text processing."""
        return self._read(self._spark, self._data_dir, name, spread=True)

    def messages(self) -> DataFrame:
        """Return the raw messages."""
        return self.table("messages")

    def judged_messages(self) -> DataFrame:
        """Return messages with a non-null value and a human-annotated verdict."""
        return judged_messages(
            self.messages(), read_table(self._spark, self._data_dir, "ratings")
        )

    def cleaned_messages(self) -> DataFrame:
        """Decode and clean all messages."""
        return clean_texts(decode(self.messages()), self.lists)

    def cleaned_posts(self) -> DataFrame:
        """Decode and clean messages with a non-null value."""
        return self.cleaned_messages().filter("msg_value IS NOT NULL")

    def labelled_messages(self) -> DataFrame:
        """Label all messages."""
        return label_messages(self.messages(), self.lists)

    def labelled_posts(self) -> DataFrame:
        """Label messages with a non-null value, adding author and day."""
        return labelled_posts(self.messages(), self.lists)

    def misspellings(self) -> DataFrame:
        """Return misspelt words in comments with their corrections, assuming messages are spelt correctly."""
        comment_counts = count_words(self.table("comments"), "body")
        reference_counts = count_words(decode(self.messages()), "raw_text")
        return find_corrections(comment_counts, reference_counts, self.lists)
