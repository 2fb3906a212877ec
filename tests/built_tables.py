"""Small test tables for all queries: regular rows from a seeded generator, a hot key, and edge cases.

All ids, titles, URLs and malformed lines are synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tastemill.sources.tables import SCHEMAS, small_table

N_USERS, N_SONGS, N_TASTES = 150, 120, 6
CATEGORIES = (
    "lore.tides",
    "lore.omens",
    "craft.lenses",
    "field.comets",
    "Lore.Tides",
    "a/b=c",
)
STOP_WORDS = ("the", "and", "of")
BEYOND_32_BITS = 2**40


def write_tables(spark: SparkSession, output_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``rows`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = small_table(spark, rows.get(name, ()), schema).toArrow()
        pq.write_table(
            table,
            output_dir / f"{name}.parquet",
            row_group_size=max(len(table) // 3, 1),
        )
    return str(output_dir)


def build_all_rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(11)
    plays = _build_plays(rng)
    return {
        "triplets": _build_triplets(plays),
        "triplet_lines": _assign_ids(_build_triplet_lines(plays)),
        "encoded_lines": list(enumerate(_build_encoded_lines(plays))),
        "mapping_lines": list(enumerate(_build_mapping_lines())),
        "track_lines": list(enumerate(_build_track_lines())),
        "user_factors": _factors(rng, N_USERS),
        "song_factors": _factors(rng, N_SONGS),
        "profile_plays": _build_profile_plays(plays),
        "story_pages": _assign_ids(_build_story_pages(rng)),
        "posts": _assign_ids(_build_posts(rng)),
        "sentence_pairs": _assign_ids(_build_sentence_pairs()),
        "stop_words": [(word,) for word in STOP_WORDS],
        "embeddings": _assign_ids(_build_embeddings(rng)),
    }


def build_page_body(hits: Sequence[dict], **extra_fields: object) -> str:
    return json.dumps({"hits": list(hits), **extra_fields})


def _assign_ids(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a unique id to each row. Some ids are negative and some exceed 32 bits."""
    return [
        (idx - 3 + BEYOND_32_BITS * (idx % 5 == 4), *row)
        for idx, row in enumerate(rows)
    ]


def _build_plays(rng: np.random.Generator) -> list[tuple[int, int, int]]:
    """Generate skewed plays clustered by taste: song 0 has a third of the rows and user 1 plays nearly every song."""
    plays = [
        (user, song, int(rng.integers(1, 12)))
        for user in range(N_USERS)
        for song in range(N_SONGS)
        if rng.random()
        < (0.7 if user % N_TASTES == song % N_TASTES else 0.3 / (1 + song / 4))
    ]
    plays += [(1, song, 1) for song in range(N_SONGS - 5)]
    return plays + [(idx % N_USERS, 0, 1) for idx in range(len(plays) // 2)]


def _build_triplets(plays: list[tuple]) -> list[tuple]:
    regular_rows = [
        (f"u{user}", f"S{song}", count, 1 + max(user // 60, song // 50))
        for user, song, count in plays
    ]
    return regular_rows + [
        (None, "S1", 5, 1),
        ("u1", None, 5, 2),
        ("u1", "S1", None, 7),
        ("u2", "S3", -4, 1),
        ("u2", "S4", 0, 3),
        ("U2", "s4", 2**31 - 1, 1),
        ("U2", "s4", 2**31 - 1, 3),
        ("", " S1", 3, -1),
        ("u,1", "S'1\n", 3, 2),
        ("\uffee", "é", 3, 2),
        ("\U0001f600", "é", 1, 2),
    ]


def _build_triplet_lines(plays: list[tuple]) -> list[tuple]:
    regular_lines = [f"u{user}|S{song}|{count}" for user, song, count in plays[::10]]
    edge_cases = [
        "",
        " \r\n",
        "user|song|count",
        "u1|S1",
        "u1|S1|2|3",
        "u1||2",
        "|S1|2",
        "u1|S1|",
        " u1 |S1|007\r",
    ]
    edge_cases += [
        "u1|S1|3.0",
        "u1|S1|-2",
        "u1|S1|1234567890",
        "u1|S1|٣",
        '"u1|S1"|5',
        "u\n1|S\r1|10",
        "u1|S1|4\n|",
    ]
    edge_cases += [
        "\U0001f600|\uffee|0",
        "\uffee|\U0001f600|999999999",
        "\u00a0u1|S1|5",
        "u1|S1|5\u2028",
    ]
    files = (("full.tsv", "\t"), ("subset.csv", ","), ("upper.CSV", ","))
    lines = [
        (name, line.replace("|", separator))
        for name, separator in files
        for line in regular_lines + edge_cases
    ]
    return [*lines, ("full.tsv", None), ("only_null.csv", None)]


def _build_encoded_lines(plays: list[tuple]) -> list[str | None]:
    lines = [f"(({user}, 'u,S,{count}'), {song})" for user, song, count in plays[::2]]
    lines += [
        f"(({user}, u'u\\tS\\t{count}'), {song})," for user, song, count in plays[1::2]
    ]
    return lines + [
        None,
        "",
        "((1, 'u,S",
        "((None, 'u,S,3'), 2)",
        "((-1, 'u,S,3'), 2)",
        "((1, 'u,S,3.5'), 2)",
        "((1, 'u\tS\t3'), 2)",
        "((1, 'u,S,3'), 2)\r",
        "((1, 'u,S,3'), 2)\n",
        "((1234567890123456789, 'u,S,3'), 2)",
        "((0 07, 'u\n,S,0'), 002)",
        "((900, 'u,S,1'), 901)",
        f"(({BEYOND_32_BITS}, 'u,S,9'), 3)",
        f"((3, 'u,S,9'), {BEYOND_32_BITS})",
    ]


def _build_mapping_lines() -> list[str | None]:
    regular_lines = [f"('S{song}', {song})" for song in range(N_SONGS) if song % 17]
    edge_cases = [
        None,
        "",
        "('S1'",
        "('', 4)",
        "('S2', None)",
        " ('S1', 001) ",
        "('S2', 3, 9)",
        f"('S5', {BEYOND_32_BITS})",
    ]
    return regular_lines + edge_cases + ["('S7', 7)"] * 60


def _build_track_lines() -> list[str | None]:
    regular_lines = [
        f"T{song}|S{song}|artist|title {song}" for song in range(N_SONGS) if song % 13
    ]
    edge_cases = [
        "",
        "T|S1|three",
        "T||artist|no song",
        "A|S2||",
        'A|S3|x|100% "loud", \\t|fifth\r',
        "|S4|x|\U0001f600",
    ]
    edge_cases += [
        "|S4|x|\uffee",
        "A|S5|x|two\nlines",
        "A<sep>S6<sep>x<sep>lower",
        "A|s7|x|other case",
    ]
    hot_key_lines = [f"T{track}|S8|artist|take {track}" for track in range(60)]
    return [
        None,
        *(
            line.replace("|", "<SEP>")
            for line in regular_lines + edge_cases + hot_key_lines
        ),
    ]


def _factors(rng: np.random.Generator, count: int) -> list[tuple]:
    """Generate factor rows with some missing ids, two zero vectors and several duplicate vectors."""
    vectors = rng.standard_normal((count, 10)) * rng.lognormal(-1, 0.5, (count, 1))
    vectors[[2, 50]] = 0
    vectors[20:26] = vectors[20]
    rows = [
        (idx, vector.tolist()) for idx, vector in enumerate(vectors) if idx % 19 != 18
    ]
    return [
        *rows,
        (BEYOND_32_BITS, rng.standard_normal(10).tolist()),
        (-5, (2 * vectors[20]).tolist()),
    ]


def _build_profile_plays(plays: list[tuple]) -> list[tuple]:
    regular_rows = [row for row in plays if row[0] in (0, 1, 2, 3, 18)]
    return (
        regular_rows
        + [
            (None, 1, 1),
            (4, None, None),
            (5, 7, None),
            (5, 9, 0),
            (5, 2**50, 4),
            (7000, 3, 2**31 - 1),
        ]
        * 2
    )


def _build_topic_text(rng: np.random.Generator, topic: int, count: int) -> str:
    topic_words = [f"topic{topic}_{word}" for word in rng.zipf(1.4, count) % 25]
    return " ".join(
        topic_words
        + [f"shared{word}" for word in rng.integers(0, 60, count // 3)]
        + ["The"]
    )


def _build_story_pages(rng: np.random.Generator) -> list[tuple]:
    start_time = datetime(2023, 11, 5, 1, 30)
    dst_transition_ts = 1_699_164_000
    stories = [
        {
            "objectID": str(story_id),
            "title": _build_topic_text(rng, story_id % 8, 6),
            "url": (
                "https://hot.example/"
                if story_id % 3 == 0
                else f"https://site.example/{story_id // 4}"
            ),
            "points": story_id,
            "num_comments": 2**40,
            "author": "someone",
            "created_at_i": dst_transition_ts + 1800 * (30 - story_id // 3),
            "_tags": ["story", {"hits": []}],
        }
        for story_id in range(160)
    ]
    pages = [
        (
            1,
            crawl,
            start_time.replace(hour=crawl),
            build_page_body(
                stories[offset : offset + page_size],
                nbHits=160 - offset,
                hitsPerPage=page_size,
            ),
        )
        for crawl, page_size in ((1, 20), (2, 50))
        for offset in range(0, 160, page_size + 1)
    ]
    edge_case_hits = [
        {},
        {"objectID": "", "title": "no id", "created_at_i": 0},
        {"objectID": "1", "title": None, "created_at_i": 4_102_444_799},
        {
            "objectID": "1",
            "title": ' “a”, b – "c" \\ d\r\n\U0001f600 ',
            "url": "",
            "author": "\\N",
            "points": -1,
        },
        {
            "objectID": 'x,"y"',
            "title": "",
            "author": "#null\r",
            "url": "https://hot.example/",
            "created_at_i": 5,
        },
        {"objectid": "wrong case", "Title": "ignored"},
        {"objectID": "2", "title": ",…", "author": '""', "url": " "},
    ]
    bodies = [
        None,
        "",
        " ",
        "<html>busy</html>",
        '{"message": "limit"}',
        '{"hits": null}',
        '{"hits": {}}',
        "[]",
    ]
    bodies += [
        '{"hits": "[]"}',
        build_page_body(stories[:2])[:-1],
        build_page_body([]) * 2,
        f"[{build_page_body([])}]",
        "{'hits': []}",
    ]
    bodies += [
        f"{build_page_body([])},{build_page_body([])}",
        f"\n{build_page_body([], nbHits=None)} ",
        build_page_body(edge_case_hits),
    ]
    pages += [
        (2, 3 + idx // 8, start_time + timedelta(days=1), body)
        for idx, body in enumerate(bodies)
    ]
    late_page = (
        1,
        9,
        start_time - timedelta(microseconds=1),
        build_page_body([{**stories[5], "title": "stale"}], nbHits=999),
    )
    return [*pages, pages[0], late_page]


def _build_posts(rng: np.random.Generator) -> list[tuple]:
    posts = [
        (
            category,
            "train" if idx % 3 else "test",
            _build_topic_text(rng, topic, int(rng.integers(15, 60))),
        )
        for topic, category in enumerate(CATEGORIES)
        for idx in range(20 + 3 * topic)
    ]
    bodies = [
        None,
        "",
        " \r\n",
        "the AND of",
        "a b c",
        "ÉCOLE école e\u0301cole",
        "snake_case 3½ x\u00a0yy 日本語",
    ]
    bodies += [
        "don't well-known \U0001f600\U0001d4b6\U0001d4b7",
        "z" * 5000,
        "shared1 " * 12_000 + "topic0_1",
    ]
    edge_cases = [
        (category, None, body) for category in (CATEGORIES[0], None) for body in bodies
    ]
    duplicates = [(CATEGORIES[idx % 2], "train", posts[0][2]) for idx in range(80)]
    return (
        posts
        + edge_cases
        + duplicates
        + [
            ("", "train", posts[30][2].upper()),
            (None, "test", posts[60][2] + " shared5"),
        ]
    )


def _build_sentence_pairs() -> list[tuple]:
    sentences = [
        None,
        "",
        "? ! a",
        "one two two",
        "TWO one\ttwo",
        "one three",
        "Übung übung 日本語",
        "two " * 900 + "end",
    ]
    return [(first, second) for first in sentences for second in sentences]


def _build_embeddings(rng: np.random.Generator) -> list[tuple]:
    centres = rng.standard_normal((10, 64))
    rows = [
        ((centres[idx % 10] + 2.5 * rng.standard_normal(64)).tolist(), idx % 10 - 2)
        for idx in range(200)
    ]
    valid_vector = rows[0][0]
    invalid_vectors = [
        None,
        [],
        valid_vector[:63],
        [*valid_vector, 1.0],
        *(
            [invalid_value, *valid_vector[1:]]
            for invalid_value in (None, np.nan, np.inf)
        ),
    ]
    return (
        rows
        + [(valid_vector, -2)] * 100
        + [(valid_vector, None), ([0.0] * 64, 50)]
        + [(vector, 99) for vector in invalid_vectors]
    )
