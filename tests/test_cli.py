"""End-to-end tests of the CLI commands, from word list files to counts."""

import pytest

from tests.awkward_data import HEADER
from tests.building import at, make_message, write_data_folder
from tests.comparing import assert_rows_equal
from undertone import cli
from undertone.sources import archive, topics
from undertone.streaming.authors import AuthorSessions


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_args: spark)
    write_data_folder(
        tmp_path,
        messages=[
            make_message(0, "Not good"),
            make_message(1, "mice"),
            make_message(2, "bad", topic="other"),
        ],
    )
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_word_lists_score_count_and_publish_end_to_end(spark, run, tmp_path):
    (tmp_path / "lexicon.txt").write_text(
        "good\t-1.0\t0.5\t[1, 2]\r\nmouse\t-2.0\r\ngood\t1.9\r\n"
    )
    (tmp_path / "index.noun").write_text("  1 a made-up notice\nmouse n 4 3 @\n")
    (tmp_path / "noun.exc").write_text("mice mouse mus\n")
    run(
        "word-lists --lexicon ~/lexicon.txt --nouns ~/index.noun --irregulars ~/noun.exc --output ~/lists"
    )
    run(
        "score --data-dir ~ --topic t --word-lists ~/lists --output ~/archive --checkpoint ~/c1 --once --event-time"
    )
    run("count ~/archive --output ~/counts --checkpoint ~/c2 --once")
    counts = spark.read.parquet(str(tmp_path / "counts"), recursiveFileLookup=True)
    assert_rows_equal(
        counts.select("window_start", "polarity", "n"),
        [(at(), "Positive", 1), (at(), "Negative", 1)],
    )
    run("count ~/archive --form chart --output ~/chart --checkpoint ~/c3 --once")
    chart_counts = spark.read.parquet(str(tmp_path / "chart"), recursiveFileLookup=True)
    assert_rows_equal(
        chart_counts.select("polarity", "n"), [("Positive", 1), ("Negative", 1)]
    )
    run("publish ~/archive --topic again --output ~/outbox")
    published = topics.read_published(spark, str(tmp_path / "outbox"))
    assert_rows_equal(
        published,
        [
            ("again", "2024-03-04T00:00:00.000000Z", text)
            for text in ("Not good", "mice")
        ],
    )


def test_score_and_count_support_non_local_filesystem(spark, run, tmp_path):
    (tmp_path / "store" / "archive").mkdir(parents=True)
    (tmp_path / "store" / "archive" / "foreign.csv").write_text(
        "Symbol,Name,When,Price\n"
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./bucket", (tmp_path / "store").as_uri()
    )
    base_uri = "viewfs://store/bucket"
    run(
        f"score --data-dir ~ --word-lists ~ --output {base_uri}/archive --checkpoint {base_uri}/c1 --once --event-time"
    )
    run(
        f"count {base_uri}/archive --output {base_uri}/counts --checkpoint {base_uri}/c2 --once"
    )
    counts = spark.read.parquet(f"{base_uri}/counts", recursiveFileLookup=True)
    assert_rows_equal(
        counts.select("polarity", "n"), [("Positive", 2), ("Negative", 1)]
    )
    expected_reject = (
        f"{base_uri}/archive/foreign.csv",
        "wrong_header",
        "Symbol,Name,When,Price",
    )
    assert_rows_equal(
        spark.read.parquet(f"{base_uri}/counts-rejects"), [expected_reject]
    )


@pytest.mark.parametrize(
    ("scorer", "label"), [("raw", "Negative"), ("python:~/mine.py:shout", "GOOD")]
)
def test_scorer_option_selects_scorer(spark, run, tmp_path, scorer, label):
    (tmp_path / "mine.py").write_text(
        "import string\n\ndef shout(texts):\n    return texts.str.upper().str.strip(string.digits)\n"
    )
    run(
        f"score --data-dir ~ --word-lists ~ --scorer {scorer} --output ~/archive --checkpoint ~/c --once"
    )
    posts = archive.read_archive(spark, str(tmp_path / "archive"))
    assert posts.filter("raw_text = 'Not good'").first().polarity == label


def test_monitor_import_and_run_commands(spark, run, tmp_path):
    run(
        "monitor sessions --data-dir ~ --word-lists ~ --output ~/sessions --checkpoint ~/c --once"
    )
    assert (
        AuthorSessions(spark, str(tmp_path / "sessions")).sessions().first().n_posts
        == 3
    )
    (tmp_path / "old.csv").write_text(
        f"{HEADER}\na,b,2024-03-04T00:00:00.000Z,Positive\n"
    )
    run("import ~/old.csv --output ~/imported")
    assert spark.read.parquet(str(tmp_path / "imported" / "posts")).count() == 1
    run("run incremental_label_load ~ --output ~/summary --keep ~/labels")
    assert (
        spark.read.parquet(str(tmp_path / "summary")).count() == 2
        and (tmp_path / "labels" / "offsets").is_dir()
    )


@pytest.mark.parametrize(
    "line",
    [
        "score --brokers b --word-lists ~ --output ~ --checkpoint ~",
        "run label_posts ~ --keep ~",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
