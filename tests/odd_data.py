"""Small synthetic test tables covering edge cases: ties, duplicates, nulls and malformed text."""

import random
from datetime import date, datetime, timedelta

# Titles that stress quoting, trimming and ordering by code point.
TITLES = [
    "Alpha",
    "alpha",
    "Alpha",
    "12 Tides",
    'Call It "Dusk"',
    "Dusk, Then Dawn",
    "Back\\slash\\",
    "NULL",
    "Été",
    "Ｚ Wide",
    "🎬 Clap",
    " padded ",
    "",
    "two\nlines",
    "#1",
    '"',
]

MALFORMED_LINES = [
    "",
    "   ",
    "1,2,3,4",
    "1,2,34,5",
    "            ",
    "u7,3,2021-01-02",
    ",3,2021-01-02",
    "7,,2021-01-02",
    "7,4.5,2021-01-02",
    "7,2147483648,2021-01-02",
    "7,3,2021-02-30",
    "9223372036854775808,3,2021-01-02",
    "7,3,2021-1-2",
    "7,3,2021-01-02 10:00:00",
    "7,3,0000-01-01",
    "7\u00a0,3,2021-01-02",
    "７,3,2021-01-02",
    "7;3;2021-01-02",
    "7,3,2021-01-02,",
    "17:",
    '"7",3,2021-01-02',
    "7\x7f,3,2021-01-02",
    "🎬🎬🎬🎬",
    "7,3,2021-01-02\u2028",
    "+,3,2021-01-02",
]

USERS = [*range(5, 110), 1000, 10_000, -3, 2**40, 2**63 - 1]
MOVIES = [*range(1, 19), 2**35, -(2**63)]
UNLISTED_MOVIE_IDS = {4, 18}

RUNS = [
    (1, 50, 5, 25),
    (2, None, None, None),
    (3, 0, 1, 1),
    (4, -5, 2, 2**31 - 1),
    (5, 80, 3, 7),
    (6, 50, 2**31 - 1, 5),
    (7, 2**31 - 1, 5, 25),
    (8, 50, 0, 25),
    (9, 50, 5, -1),
    (10, 50, 5, 3),
]


def make_edge_case_tables(seed):
    """Return the rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    movies = [
        (movie_id, rng.choice([None, 1999, 2022, 2022]), rng.choice(TITLES))
        for movie_id in [*MOVIES, 77, 99]
        if movie_id not in UNLISTED_MOVIE_IDS
    ]
    return {
        "ratings": make_edge_case_ratings(rng),
        "movies": movies,
        "rating_feed": make_edge_case_events(rng),
        "rating_files": make_edge_case_files(rng),
        "rating_lines": [(line,) for line in _make_edge_case_rating_lines(rng)],
        "title_lines": [(line,) for line in _make_edge_case_title_lines(rng, movies)],
        "report_runs": RUNS,
    }


def make_edge_case_ratings(rng):
    review_dates = [
        date(year, month, 15) for year in (2022, 2023) for month in (1, 2, 6, 7, 12)
    ]

    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    rows = []
    # Both movies in a pair get identical ratings so that their means tie.
    for movie_pair in zip(MOVIES[::2], MOVIES[1::2], strict=True):
        rating_values = rng.choice(
            [[4, 5, 5], [3, 4, 5], [1, 2, 4, 4], [1, 5]]
        ) * 10 + [0, 6]
        for _ in range(rng.choice([40, 75, 260, 260])):
            user_id, rating = maybe_null(rng.choice(USERS)), maybe_null(
                rng.choice(rating_values)
            )
            rows += [
                (user_id, movie_id, rating, maybe_null(rng.choice(review_dates)))
                for movie_id in movie_pair
            ]
    # This movie has the highest mean rating and enough rows, but too few distinct raters.
    rows += [(user_id, 77, 5, review_dates[0]) for user_id in USERS[:49]] * 2
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def make_edge_case_events(rng):
    events = []
    for event_id, row in enumerate(make_edge_case_ratings(rng)[:1500]):
        event_time = datetime.combine(row[3] or date(2024, 1, 1), datetime.min.time())
        delay = timedelta(
            days=rng.choice([-1, 0, 7, 8, 400]), hours=rng.choice([0, 23])
        )
        events.append((*row, event_time + delay, event_id))
    events += rng.sample(events, 200)
    rng.shuffle(events)
    return events


def make_edge_case_files(rng):
    ratings = make_edge_case_ratings(rng)
    bodies = {
        "empty.txt": "",
        "header only.txt": "3:\n",
        "blank.txt": "\n",
        "headless.txt": "7,3,2021-01-02\n8,3,2021-01-02\nx\n",
        "named.txt": "movie 3:\n7,3,2021-01-02",
        "again+100%.txt": "1:\n7,3,2021-01-02\n\n\n",
        "old/m1.txt": "1:\n7,1,2021-01-02\n",
        "year=2020/empty.txt": "",
    }
    for movie_id in MOVIES:
        lines = [_format_rating_line(rng, row) for row in ratings if row[1] == movie_id]
        lines += rng.sample(MALFORMED_LINES, 6)
        rng.shuffle(lines)
        header = rng.choice(["{}:", " {} :", "{}:resent: twice", "{}"]).format(movie_id)
        line_ending = rng.choice(["\n", "\r\n", "\r"])
        bodies[f"m{movie_id}.txt"] = line_ending.join([header, *lines]) + rng.choice(
            [line_ending, ""]
        )
    return [
        (name, datetime(2024, 1, rng.randint(1, 12), rng.choice([0, 23])), body)
        for name, body in bodies.items()
    ]


def _format_rating_line(rng, row):
    user_id, _, rating, review_date = ("" if value is None else value for value in row)
    template = rng.choice(["{},{},{}", "{},{},{}", " {} ,\t+{}\x01, {} ", "{},0{},{}"])
    return template.format(user_id, rating, review_date)


def _make_edge_case_rating_lines(rng):
    suffixes = [",{}", ",{}", ", {} ", ",{},web"]
    lines = [
        _format_rating_line(rng, row) + rng.choice(suffixes).format(row[1])
        for row in make_edge_case_ratings(rng)
    ]
    return lines + MALFORMED_LINES * 2 + [f"{line},3" for line in MALFORMED_LINES]


def _make_edge_case_title_lines(rng, movies):
    lines = [
        f"{movie_id},{year or ' NULL'},{title.replace(chr(10), ' ')}"
        for movie_id, year, title in movies
    ]
    corrections = [
        f" +{movie_id} , 2022 ,{rng.choice(TITLES[:11])}" for movie_id in (1, 2, 3, 500)
    ]
    malformed = [
        "",
        "id,year,title",
        "5,null,Lower",
        "5,,No Year",
        "5,2001",
        "5,2001,\t",
        "5,NULLx,Y",
    ]
    return lines[:-1] + lines[:3] + corrections + malformed
