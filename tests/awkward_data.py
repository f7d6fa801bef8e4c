"""Synthetic tables with many edge cases: ties, duplicates, nulls, invalid UTF-8 and boundary timestamps."""

import random

from tests.building import BOOSTERS, IDIOMS, LEXICON, NEGATORS, NOUNS, at, make_message

AUTHORS = [
    "ann",
    "Ann",
    "ann",
    "BOB",
    "bob",
    "cy_1",
    "dee",
    "Émile",
    "eve",
    "",
    None,
    b"\xffx",
]
HANDLES = ["ann", "Bob", "cy_1", "dee", "eve", "nobody"]
WORDS = [
    *LEXICON,
    *BOOSTERS,
    *NEGATORS,
    *IDIOMS,
    *NOUNS,
    "least",
    "gonna",
    "problems",
    "xes",
    "geese",
    "the",
    "meh",
]
SPECIAL_TOKENS = [
    *(
        "#Tag",
        "#tag#two",
        "#x_1",
        "#café",
        "#\u212aelvin",
        "@Bob",
        "a@dee",
        "@ann@eve",
        "naïve",
        "😀",
        "\\N",
        "null",
    ),
    *(
        "https://WWW.a.example./p",
        "http://http://b.example",
        "https://@cy_1/x",
        "HTTP://...",
        '"',
        "\\",
        ",",
        "\r\n",
    ),
]
EDGE_CASE_VALUES = [
    None,
    b"",
    b" \t\x0b",
    b"bad \xff good",
    b"\xf0\x9f\x98",
    b"\xed\xa0\x80 ugly",
    "\ufeff\ufffd",
    "\\N",
    "ok",
]
LABELS = ["Positive", "Negative"] * 8 + [None, "", "positive", "Negative ", "Neutral"]
HEADER = "CleanedTweets,Tweets,Time,PolarityScore"


def _random_text(rng: random.Random) -> str:
    return " ".join(
        rng.choice(SPECIAL_TOKENS if rng.random() < 0.25 else WORDS)
        for _ in range(rng.randrange(1, 12))
    )


def _random_time(rng: random.Random):
    return at(
        5 * rng.randrange(-14, 14),
        days=rng.choice([0, 0, 1, 4]),
        microseconds=rng.choice([0, 0, 0, -1, 1]),
    )


def messages(rng: random.Random, n: int = 500) -> list[tuple]:
    rows, offsets = [], {}
    for _ in range(n):
        topic_partition = rng.choice(
            [("t", 0), ("t", 0), ("t", 1), ("u'\\", 0), ("U", 2**33)]
        )
        offsets[topic_partition] = offsets.get(
            topic_partition, 2**32 - 40
        ) + rng.choice([1, 1, 1, 2, 70_000])
        key = rng.choice(AUTHORS)
        text = _random_text(rng)
        timestamp = _random_time(rng)
        draw = rng.random()
        prior_row = rng.choice(rows[-30:]) if rows else None
        if draw < 0.08:
            text = rng.choice(EDGE_CASE_VALUES)
        elif draw < 0.4:
            text = f"@{rng.choice(HANDLES)} {text}"
        elif draw < 0.65 and prior_row and prior_row[3] and prior_row[4] is not None:
            text = b"RT @" + prior_row[3] + b": " + prior_row[4]
            timestamp = rng.choice([timestamp, prior_row[5]])
        elif draw < 0.72 and prior_row:
            key, text, timestamp = prior_row[3:6]
        rows.append(
            make_message(
                offsets[topic_partition], text, timestamp, key, *topic_partition
            )
        )
    return rows


def generate_ratings(rng: random.Random, message_rows: list[tuple]) -> list[tuple]:
    delays = [
        at(**delay) - at()
        for delay in (
            {},
            {"days": 1},
            {"days": 1, "microseconds": 1},
            {"microseconds": -1},
        )
    ]
    sampled_rows = rng.choices(
        [*message_rows, make_message(-1, "absent")], k=len(message_rows)
    )
    return [
        (*row[:3], rng.randrange(3), rng.choice(LABELS), row[5] + rng.choice(delays))
        for row in sampled_rows
    ]


def scored_posts(rng: random.Random, n_files: int = 80) -> list[tuple]:
    files = []
    for _ in range(n_files):
        if files and rng.random() < 0.4:
            source_rows = rng.choice(files)
            files.append(
                rng.choice(
                    [
                        source_rows[::-1],
                        source_rows[1:] or source_rows,
                        source_rows + source_rows[:1],
                    ]
                )
            )
            continue
        cleaned_texts = [
            rng.choice(
                [
                    None,
                    "",
                    "very least good",
                    "at least  good q bad",
                    *[_random_text(rng)] * 8,
                ]
            )
            for _ in range(5)
        ]
        raw_texts = [
            rng.choice([None, "", "\\N", HEADER, " x\r", *[_random_text(rng)] * 8])
            for _ in cleaned_texts
        ]
        timestamp = rng.choice([None, *[_random_time(rng)] * 8])
        files.append(
            [
                (*pair, timestamp, rng.choice(LABELS))
                for pair in zip(cleaned_texts, raw_texts)
            ]
        )
    return [
        (file_index * 7, *row)
        for file_index, file_rows in enumerate(files)
        for row in file_rows
    ]


def archive_files(rng: random.Random, n_files: int = 30) -> list[tuple]:
    def make_csv_record() -> str:
        escaped = _random_text(rng).replace("\\", "\\\\").replace('"', '\\"')
        timestamp = f"{_random_time(rng).isoformat(timespec='milliseconds')}{rng.choice(['Z', 'Z', '+05:30', '-05:00', ''])}"
        return f'{rng.choice(["", " a\\b "])},"{escaped}",{timestamp},{rng.choice(LABELS)}{rng.choice([""] * 9 + [",x"])}'

    texts = [
        "\n".join([HEADER, "", *(make_csv_record() for _ in range(6)), ""])
        for _ in range(n_files)
    ]
    texts += [text[: rng.randrange(len(text))] for text in texts[:10]] + [
        None,
        "",
        HEADER,
        "Time,Open\n1,2\n",
        make_csv_record(),
    ]
    return [
        (file_index, _random_time(rng), text) for file_index, text in enumerate(texts)
    ]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    message_rows = messages(rng)
    edited_words = [
        "good",
        "bad",
        "never",
        "really",
        "meh",
        "problem",
        "chip",
        "least",
        "x",
        "Good",
    ]
    return {
        "messages": message_rows,
        "ratings": generate_ratings(rng, message_rows),
        "scored_posts": scored_posts(rng),
        "archive_files": archive_files(rng),
        "documents": list(
            enumerate(
                [
                    None,
                    "",
                    "\n".join(_random_text(rng) for _ in range(300)),
                    "good",
                    "good",
                ]
            )
        ),
        "lexicon_edits": [
            (
                edit_id,
                rng.choice(edited_words),
                at(days=rng.choice([-1, 0, 1])),
                rng.choice([None, 0.0, 1.1, -3.2]),
            )
            for edit_id in rng.sample(range(100), 40)
        ],
        "comments": list(
            enumerate(
                [
                    None,
                    "",
                    *(_random_text(rng).replace("o", "ooo", 1) for _ in range(40)),
                ]
            )
        ),
    }
