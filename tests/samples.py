"""Small sample tables for the tests. All reviews, files, messages and word lists are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from guestlex.sources import schemas

SCHEMAS = {
    "guest_reviews": schemas.REVIEWS_SCHEMA,
    "review_files": schemas.FILE_ARCHIVE_SCHEMA,
    "review_feed": schemas.FEED_SCHEMA,
    "stop_words": schemas.STOP_WORDS_SCHEMA,
    "polarity_lexicon": schemas.SENTIMENT_LEXICON_SCHEMA,
    "valence_lexicon": schemas.VALENCE_LEXICON_SCHEMA,
    "emotion_lexicon": schemas.SENTIMENT_LEXICON_SCHEMA,
    "polarity_changes": schemas.SENTIMENT_LEXICON_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet(path: Path, rows: list[tuple], schema: schemas.Schema) -> None:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
        ),
        path,
    )


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in `SCHEMAS` as Parquet; those missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def entries(words_by_category: dict) -> list[tuple]:
    return [
        (word, category)
        for category, words in words_by_category.items()
        for word in words.split()
    ]


def make_message(
    message_id,
    review_id,
    change_type,
    text,
    rating=5,
    hotel_id=1,
    day=1,
    hours_late=0.0,
) -> tuple:
    changed_at = datetime(2024, 1, 1, 23, 30) + timedelta(days=day - 1)
    received_at = changed_at + timedelta(hours=hours_late)
    return (
        message_id,
        review_id,
        change_type,
        text,
        rating,
        hotel_id,
        changed_at,
        received_at,
    )


WORD_LISTS = {
    "stop_words": [(word,) for word in "and but on the it was not good".split()],
    "polarity_lexicon": entries(
        {
            "positive": "lovely clean friendly good superb cheap",
            "negative": "dirty rude noisy awful cheap",
        }
    ),
    "valence_lexicon": entries(
        {
            5: "superb",
            3: "lovely good",
            2: "clean friendly",
            0: "cheap",
            -1: "noisy",
            -2: "dirty rude",
            -3: "awful",
        }
    ),
    "emotion_lexicon": entries(
        {
            "joy": "lovely clean",
            "positive": "lovely clean superb",
            "trust": "clean friendly",
            "disgust": "dirty awful",
            "negative": "dirty noisy awful cheap",
            "anger": "rude",
        }
    ),
}

# Small enough to compute the expected scores by hand.
SAMPLE_REVIEWS = [
    (1, "Lovely room, clean and friendly staff", 5),
    (2, "Dirty room and rude staff", 1),
    (3, "Clean but noisy", 3),
    (4, "Room 101 on the 4th floor", 4),
    (5, "It was the", 2),
    (6, "2008 42", 5),
    (7, "Not clean", 2),
    (8, "Good good awful", 4),
    (9, "cheap cheap lovely", 3),
    (10, "Superb!", None),
]

BASIC_TABLES = {
    **WORD_LISTS,
    "guest_reviews": [
        (*review, 1, datetime(2022, review[0], 1)) for review in SAMPLE_REVIEWS
    ],
}

_EDGE_CASE_REVIEWS = [
    (-7, None, 3, None, None),
    (-6, "", None, 2, datetime(2021, 12, 31, 23, 59, 59)),
    (-5, " \t\u00a0", 5, 2, datetime(2022, 1, 1)),
    (-4, "!!! ... 👍", 0, 2, None),
    (-3, "the the", 1, 3, datetime(2022, 1, 31, 23, 59)),
    (-2, "it", 1, 3, datetime(2022, 2, 1)),
    (-1, "100 ٣٤ ２０", 10, None, datetime(2022, 2, 1)),
    (0, "NA", 4, 3, datetime(2022, 2, 2)),
    (20, ' wasn’t "CLEAN",\r\nnever dirty\\ no. Rude\n', 2, 2, datetime(2021, 11, 5)),
    (21, "room room dirty staff didn't lovely pool", 1, 2, datetime(2022, 2, 5)),
    (
        22,
        "clean.staff top-notch $1,200.50 cafe\u0301 Straße 房间",
        6,
        2,
        datetime(2022, 3, 5),
    ),
    (23, "x" * 50_000 + " awful", 5, 2, datetime(2022, 7, 5)),
    (24, "noisy lovely rude " * 700, 5, 2, datetime(2022, 7, 6)),
    (
        25,
        "see https://t.example/Ab٣ &amp;amp; https://t.example/ 'the #fab @desk ' 'clean'",
        3,
        2,
        None,
    ),
    (26, "meh bland vile sublime 100", 2, None, datetime(2023, 1, 1)),
    (2**40 + 3, "Dirty room and rude staff", 1, 3, datetime(2023, 1, 1)),
    *(
        (
            100 + n,
            "rude " * (n % 4) + "clean bathroom " * (n % 3),
            1 + n % 5,
            4 + n % 3,
            None,
        )
        for n in range(30)
    ),
]

EDGE_CASE_FILES = [
    (
        9,
        "b.csv",
        "primary",
        '\ufeff"Review","Rating"\r\n"clean, ""quiet""\r\nroom  ",5\r\n\r\n  rude\t, 1 \r\n"NA",NA',
    ),
    (8, "b.csv", "mirror", "Review,Rating\nnever read,1\n"),
    (
        7,
        "a.csv",
        "mirror",
        'Review,Rating\n\ndirty,five\ndirty,3.5\nlovely\nlovely,4,phone\n,2\n"",+3\nawful \\,-1\n',
    ),
    (6, "empty.csv", "primary", ""),
    (5, "empty.csv", "mirror", "Review,Rating\nhidden by the empty copy,5\n"),
    (1, ".plain*.csv.gz", "mirror", "Review,Rating\nnot compressed,3\n"),
    (4, "header.csv", "primary", "Review,Rating"),
    (
        3,
        "Z [1] 100%+é/x:y.csv",
        "tape",
        "Review,Rating\nsuperb,99999999999\nsuperb,\n2008,5\nnoisy,5\nnoisy,5\n",
    ),
    (13, "Z [1] 100%+é/x:y.csv", "mirror", "Review,Rating\nhigher id,1\n"),
    (2, "_twice.csv", "primary", "Review,Rating\ncheap,2\nfriendly,1\nthe,4\n"),
    (12, "_twice.csv", "primary", "Review,Rating\nhigher id,1\n"),
]

EDGE_CASE_FEED = [
    make_message(1, 1, "edit", "awful", 1, day=3),
    make_message(1, 1, "edit", "awful", 1, day=3),
    make_message(2, 1, "edit", "superb", day=2, hours_late=900),
    make_message(3, 2, "delete", None, None, day=5),
    make_message(4, 2, "edit", "lovely", day=4, hours_late=800),
    make_message(5, 3, "delete", None, None, day=1),
    make_message(6, 3, "edit", "clean", hotel_id=None, day=20),
    make_message(7, 4, "edit", "it was the", day=6, hours_late=24),
    make_message(8, 500, "post", "dirty", 1, 7, day=1, hours_late=24.001),
    make_message(9, 501, "post", "rude", None, 7, day=2, hours_late=-1),
    make_message(10, 502, "post", "lovely", 5, 7, day=8),
    make_message(11, 500, "edit", "dirty lovely lovely", 4, 8, day=25),
    make_message(12, 503, "post", "2008", 5, 9, day=9),
    make_message(13, 503, "delete", "text on a delete", 5, 9, day=9, hours_late=500),
    make_message(14, 504, "post", None, 3, None, day=30),
    make_message(15, 505, "Delete", "noisy", 2, 7, day=31),
    make_message(16, 506, "post", "unknown words", 2, None, day=2),
]

EDGE_CASE_TABLES = {
    "guest_reviews": BASIC_TABLES["guest_reviews"] + _EDGE_CASE_REVIEWS,
    "review_files": EDGE_CASE_FILES,
    "review_feed": EDGE_CASE_FEED,
    "stop_words": WORD_LISTS["stop_words"]
    + [("the",), ("Room",), ("staff ",), ("pool",), ("",)],
    "polarity_lexicon": WORD_LISTS["polarity_lexicon"]
    + [
        ("rude", "negative"),
        ("100", "positive"),
        ("meh", None),
        ("vile", "Negative"),
        ("top-notch", "positive"),
    ]
    + [("", "negative"), ("DIRTY", "positive")],
    "valence_lexicon": WORD_LISTS["valence_lexicon"]
    + [
        ("rude", -4),
        ("100", -2),
        ("meh", None),
        ("vile", -7),
        ("sublime", 6),
        (" clean", -5),
    ],
    "emotion_lexicon": WORD_LISTS["emotion_lexicon"]
    + [
        ("rude", "anger"),
        ("100", "trust"),
        ("meh", None),
        ("vile", "Anger"),
        ("bland", "calm"),
        ("good", "fear"),
    ],
    "polarity_changes": entries(
        {
            "negative": "cheap cheap floor noisy",
            "positive": "noisy the",
            None: "rude cheap",
        }
    ),
}
