"""Small input tables for tests. All rows, including the malformed lines, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import product

GUEST_USER_ID = 7
USERS = [GUEST_USER_ID, *range(8, 40), *(2**40 + n for n in range(12))]
MOVIES = [*range(1, 13), *range(95, 125), *(2**50 + n for n in range(8))]
POPULAR_MOVIES = MOVIES[:3]
GUEST_ONLY_MOVIES = list(range(1000, 1090))
LOW_ACTIVITY_USERS = list(range(500, 640))
LONER, STRANGER, NEWCOMER = 900, 901, 902

# Only the guest user and the popular movies have more current ratings than this.
ORDINARY_ROWS = 45

_START = datetime(2023, 2, 20)
_EPOCH = datetime(1970, 1, 1)


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    rating_log = _make_rating_log(rng)
    return {
        "ratings": rating_log,
        "movies": _make_movies(rng),
        "rating_lines": _make_rating_lines(rng, rating_log),
        "movie_lines": _make_movie_lines(rng),
        "genre_lines": list(
            enumerate(
                [
                    "Heist|0",
                    "Farce|1",
                    " Kid's |02|x",
                    "Old|3",
                    "no id",
                    "x|-4",
                    "New|3",
                    "",
                ]
            )
        ),
        "visitor_ratings": _make_visitor_ratings(rng),
        "rec_requests": _make_requests(),
    }


def make_dense_rating_log() -> list[tuple]:
    """Build a log where every user has over 200 candidate neighbors, tied in groups of four."""
    rng, rows = random.Random(12), []
    for first_id in range(0, 256, 4):
        history = [
            (movie, float(rng.randint(1, 5))) for movie in rng.sample(range(32), 27)
        ]
        for user, (day, (movie, rating)) in product(
            range(first_id, first_id + 4), enumerate(history)
        ):
            rows.append((user, movie, rating, *[_START + timedelta(days=day)] * 2))
        # The four users differ only in this movie, so it reveals which were selected as neighbors.
        rows += [
            (user, 1000 + user, 5.0, None, _START)
            for user in range(first_id, first_id + 4)
        ]
    return rows


def _make_rating_log(rng: random.Random) -> list[tuple]:
    rows = []

    def add_rating(user, movie, rating, day=None, delays=(0, 0, 7, 8)):
        day = rng.choice([0, 1, 13, 20, 20, 27]) if day is None else day
        rated_at = _START + timedelta(days=day, minutes=10 * rng.randrange(24))
        rows.append(
            (
                user,
                movie,
                rating,
                rated_at,
                rated_at + timedelta(days=rng.choice(delays)),
            )
        )

    def random_rating():
        return rng.randint(2, 10) / 2

    for user in USERS[1:]:
        for movie in POPULAR_MOVIES[: rng.randint(0, 3)] + rng.sample(
            MOVIES[3:], rng.randint(8, 34)
        ):
            # Two users have constant ratings; 3.7 is not exactly representable as a double.
            add_rating(
                user,
                movie,
                {8: 3.7, 12: 0.0, 16: -random_rating()}.get(user, random_rating()),
            )
    for movie in MOVIES[:40]:
        add_rating(GUEST_USER_ID, movie, random_rating())
    for movie in GUEST_ONLY_MOVIES:
        add_rating(GUEST_USER_ID, movie, rng.choice([5.0, 5.0, 5.0, 4.5]))
    for user in LOW_ACTIVITY_USERS:
        for movie in POPULAR_MOVIES[: rng.randint(1, 3)]:
            add_rating(user, movie, rng.choice([4.0, 4.0, 4.0, 2.0]))
    for movie in [movie for user, movie, *_ in rows if user == 9]:
        add_rating(-5, movie, random_rating())
    add_rating(LONER, 9999, 10.0)

    for user, movie, *_ in rng.sample(rows, 60):
        if user not in (8, 12):
            add_rating(user, movie, random_rating())
    for user in (*USERS[20:24], 41):
        for movie in [*rng.sample(MOVIES, 20), 777]:
            add_rating(user, movie, random_rating(), day=60)
    for movie in [*MOVIES[20:35], 778]:
        add_rating(NEWCOMER, movie, random_rating(), day=60, delays=[8])
    rows += rng.sample(rows, 40)
    rows += [
        (user, movie, rating, rated_at, _START)
        for user, movie, rating, rated_at in [
            (None, 1, 3.0, _START),
            (10, None, 3.0, _START),
            (None, None, None, None),
            (10, 4, None, _START),
            (10, 5, math.nan, _START),
            (STRANGER, 6, math.inf, _START),
            (10, 7, 5.0, None),
            (10, 888, 2.0, None),
            (10, 888, 1.0, None),
        ]
    ]
    rng.shuffle(rows)
    return rows


def _make_requests() -> list[tuple]:
    users = [
        GUEST_USER_ID,
        GUEST_USER_ID,
        None,
        LONER,
        STRANGER,
        *USERS[1::4],
        *LOW_ACTIVITY_USERS[:20],
    ]
    requests = [(user, 13) for user in users] + [(user, 19.5) for user in USERS[1:30:8]]
    requests += [(user, 59) for user in (USERS[21], GUEST_USER_ID)]
    return [
        (n, user, _START + timedelta(days=day))
        for n, (user, day) in enumerate(requests)
    ]


def _make_genre_flags(rng: random.Random) -> list[int]:
    return [int(rng.random() < 0.3) for _ in range(6)]


def _make_movies(rng: random.Random) -> list[tuple]:
    edge_case_flags = [None, [], [1], [0, None, 1, 2], [0] * 70 + [1], [0] * 6]
    edge_case_titles = [None, "", "  padded ", '"Quoted', "Émigré 映画", "long " * 500]
    rows = list(zip(MOVIES[3:9], edge_case_titles, edge_case_flags))
    rows += [
        (m, f"Film {m}", _make_genre_flags(rng))
        for m in (*POPULAR_MOVIES, *MOVIES[11:], *range(2000, 2012))
    ]
    return rows + [(m, f"Film {m}", [0, 1]) for m in GUEST_ONLY_MOVIES[:70]]


def _make_rating_lines(rng: random.Random, rating_log: list[tuple]) -> list[tuple]:
    lines = [
        f"{user}\t{movie}\t{rating}\t{int((rated_at - _EPOCH).total_seconds()) + rng.randint(-1, 1)}"
        for user, movie, rating, rated_at, _ in rating_log
        if rated_at and rng.random() < 0.9
    ]
    lines += [
        "",
        " \t\u00a0",
        "user movie rating time",
        "10 4",
        "10,4,3,99",
        "\t0010   004 \t+4.25  ",
        "11\u00a05\u20033\u00a0soon",
        "42 5 -1 12345678901 extra",
        "42 6 3. 1",
        "42 7 .5",
        "42 8 3,5",
        "42 9 1e1",
        "42 10 2 9999999999",
        "٤٢ 1 3",
        "1234567890123456789 1 3",
    ]
    return [(n * 3, f"ratings-{n % 3}.txt", line) for n, line in enumerate(lines)]


def _make_movie_lines(rng: random.Random) -> list[tuple]:
    def encode_line(movie, title, flags):
        return "|".join([str(movie), title, "1999", "", "", *map(str, flags)]).encode(
            "latin-1"
        )

    lines = [
        encode_line(m, f"Café {m}", _make_genre_flags(rng))
        for m in rng.sample(MOVIES[1:], 44)
    ]
    lines += [encode_line(m, f"Film {m}", [0, 1]) for m in GUEST_ONLY_MOVIES[20:]]
    lines += [
        encode_line(2, '"Open quote \\', [1] * 9),
        encode_line("003", "", [0]),
        encode_line(5, "Bad flag", [0, 2]),
        encode_line(6, "Stray pipe", [0, 1, ""]),
        encode_line("x7", "Bad id", [1]),
        "8|Ünïcode in UTF-8||||1|0".encode(),
        b"9|Cut short|19",
        b"10",
        b"",
        b" \xa0\t",
    ]
    rows = [(n * 7, raw) for n, raw in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _make_visitor_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        (v, m, rng.randint(2, 10) / 2) for v in range(8) for m in rng.sample(MOVIES, 5)
    ]
    zero_sum_rows = [(22, 2, 3.0), (22, 2, -3.0)]
    invalid_rows = [
        (20, None, 4.0),
        (20, 2, None),
        (20, 2, math.nan),
        (21, 424242, 5.0),
    ]
    rows = [
        *rows,
        rows[0],
        *zero_sum_rows,
        *invalid_rows,
        (23, 1050, -2.0),
        (23, 2, 1.0),
    ]
    title_templates = ["CAFE {}", "Flim {} (1999)", "caf\u00e9-{}", "Nothing like it"]
    return [
        (v, m, rating, m and title_templates[v % 4].format(m)) for v, m, rating in rows
    ]
