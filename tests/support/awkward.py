"""Small test tables dominated by edge cases. All values, including the corrupted text, are synthetic.

The data is skewed: one movie has a third of the clicks and one user a third of the ratings. Timestamps
cluster around window boundaries and midnight to exercise ties and boundary conditions.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from random import Random

from tests.support.tables import timestamp_at

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HOT_MOVIE, HOT_USER = 7, 777

MOVIES = [-5, 0, *range(1, 34), 2**31 - 1, 2**31, 2**32 + 7, 2**63 - 1]
USER_IDS = [-(2**63), -1, *range(1, 40), 2**31, 2**32 + 1]
TITLES = [
    None,
    "",
    " ",
    "Plain",
    "plain",
    'With, "both"',
    "café",
    "café",
    "～",
    "\U0001f3ac",
    "武侠",
]
CATEGORIES = [
    None,
    "Sci-Fi",
    "Sci-Fi",
    "Sci-Fi ",
    "SCI-FI",
    "Sci-Fi|Mystery",
    "Farce",
    "Farce",
    "unknown",
    "",
]

MOVIE_LINES = [
    f"{BOM}movieId,title,category\r",
    "movieId,title,category",
    None,
    "",
    "\r",
    BOM,
    "1,First,Sci-Fi\r",
    "1,Revised,",
    '"2","Comma, The","Farce"\r',
    '3,"""Quoted"" Again",Farce',
    '4,"",""',
    f"{BOM}900,Marked,Sci-Fi",
    "007, padded ,Sci-Fi ",
    "901,,",
    "901,,",
    '902,"' + 'long "" ' * 3_000 + '",Farce',
    '903,"Unclosed,Farce',
    '904,Stray " quote,Farce',
    '905,"Closed"early,Farce',
    "906,Too few",
    "907,Too,many,fields",
    "908;Wrong;Separator",
    ",No id,Farce",
    " 909,Padded id,Farce",
    "-910,Signed id,Farce",
    "٩١١,Other digits,Farce",
    "999999999999999999,Longest id,Farce",
    "1000000000000000000,Too long an id,Farce",
]

RATING_LINES = [
    f"{BOM}userId,movieId,rating,timestamp\r",
    None,
    "",
    '"1","2","4.5","100"',
    "1,3,-1,",
    "1,4,7,yesterday",
    "1,5,NaN,100",
    "1,5,4.,100",
    "1,5,.5,100",
    "1,5,1e0,100",
    "1,5, 4,100",
    "guest,5,4,100",
    "1,,4,100",
    "1,5",
    "1,5,3,5,100",
    '1,"5,4,100',
]

RAW_MOVIE_IDS = [
    None,
    "",
    "7",
    "7",
    "7",
    "007",
    " 8 ",
    "9",
    "4294967303",
    "\t7",
    "7\n",
    "-7",
    "7.0",
    "m7",
    "1" * 19,
]
RAW_TIMESTAMPS = [
    *(
        None,
        "",
        "########",
        "2025/9/15",
        "2025-9-15 8:05",
        "2025/9/15 8:05:07",
        "2025/9/15 8:5",
        "25/9/15 8:05",
    ),
    *(
        "2025/9/31 8:05",
        "2025/2/29 8:05",
        "2025/13/1 8:05",
        "2025/9/15 24:00",
        "2025/9/15 8:60",
        "2025/9/15  8:05",
    ),
    *(
        "2025/9/15 8:05",
        "2025/09/15 08:05",
        " 2025/9/15 8:06 ",
        "2024/2/29 0:00",
        "2025/10/5 2:30",
        "2025/10/13 23:59",
    ),
]

RUN_TIMESTAMPS = [datetime(2025, month, 1, tzinfo=UTC) for month in (2, 4, 6)]


def tables() -> dict[str, list[tuple]]:
    rng = Random(1)
    choice = rng.choice
    catalog_movie_ids = [*MOVIES[:-6], MOVIES[-1], *MOVIES[5:15], None, None]
    generated_rating_lines = [
        f"{choice(USER_IDS[2:])},{choice(MOVIES[1:-1])},{choice([1, 3.5, 5])},{_random_epoch_seconds(rng)}"
        for _ in range(150)
    ]
    user_movie_pairs = {
        (
            str(choice([*USER_IDS[:20], HOT_USER])),
            choice([*map(str, MOVIES), "07", "7 "]),
        )
        for _ in range(150)
    }
    for index, (user_id, movie_id) in enumerate(sorted(user_movie_pairs)[::5]):
        generated_rating_lines.append(
            f"{user_id},{movie_id},4,{int(timestamp_at(hours=2 * index).timestamp())}"
        )
    request_user_ids = [
        None,
        "",
        "07",
        "7 ",
        "guest",
        *map(str, USER_IDS),
        *[str(HOT_USER)] * 20,
    ]
    return {
        "movies": [
            (movie_id, choice(TITLES), choice(CATEGORIES))
            for movie_id in catalog_movie_ids
        ]
        + [(1, "Twin", "Sci-Fi")] * 2,
        "ratings": _ratings(rng),
        "click_stream": _clicks(rng),
        "click_log": [
            (
                3 * line_no - 20,
                choice(RAW_MOVIE_IDS),
                choice(RAW_TIMESTAMPS),
                choice([2, 10]),
            )
            for line_no in range(400)
        ],
        "movie_lines": [
            (2 * line_no, choice(["a.csv", "b.csv"]), text)
            for line_no, text in enumerate(MOVIE_LINES)
        ],
        "rating_lines": [
            (line_no, f"{line_no // 100}.csv", text)
            for line_no, text in enumerate(RATING_LINES + generated_rating_lines)
        ],
        "stored_totals": [
            (
                movie_id,
                choice([0, 5, 2**40]),
                choice([None, timestamp_at(0.9), timestamp_at(days=9)]),
            )
            for movie_id in [99, *MOVIES[::2]]
        ],
        "stored_recos": [
            (
                f"{user_id}_{movie_id}",
                user_id,
                movie_id,
                choice(["unknown", *TITLES[1:]]),
                "4.50",
                choice(RUN_TIMESTAMPS),
            )
            for user_id, movie_id in sorted(user_movie_pairs)
        ],
        "reco_requests": [
            (
                request_id,
                choice(request_user_ids),
                timestamp_at(hours=choice([0, 1, 24, 25.5, 72])),
            )
            for request_id in range(120)
        ],
    }


def _random_epoch_seconds(rng: Random) -> int:
    return rng.choice(
        [
            0,
            1_700_000_000,
            int(RUN_TIMESTAMPS[1].timestamp()),
            1_751_327_999,
            1_751_328_000,
            1_760_000_000_000,
        ]
    )


def _ratings(rng: Random) -> list[tuple]:
    def generate_rating(user_id: int | None, movie_id: int | None) -> tuple:
        valid_rating = (
            1.0
            + ((user_id or 0) % 3 + (movie_id or 0) % 5) * 0.5
            + rng.choice([0, 0.5, 1])
        )
        rating = rng.choice(
            [None, math.nan, math.inf, -math.inf, -1.0, *[valid_rating] * 40]
        )
        return (
            user_id,
            movie_id,
            rating,
            rng.choice([None, *[_random_epoch_seconds(rng)] * 9]),
        )

    base_rows = [
        generate_rating(rng.choice([None, *USER_IDS]), rng.choice([None, *MOVIES]))
        for _ in range(700)
    ]
    hot_user_rows = [generate_rating(HOT_USER, rng.choice(MOVIES)) for _ in range(400)]
    similar_user_rows = [
        (user_id, movie_id, 4.0, 1)
        for user_id in (501, 502, 503)
        for movie_id in MOVIES[: 22 if user_id < 503 else 26]
    ]
    disconnected_rows = [
        (600, 601, 3.0, 1),
        (601, 601, 5.0, 1),
        (601, 602, 2.0, 1),
        (602, 600, 4.0, 1),
    ]
    cold_start_rows = [
        (700, 1, 5.0, 1_760_000_000),
        (700, 2, 1.0, 1_760_000_000),
        (701, 800, 4.0, 1_760_000_000),
    ]
    return (
        base_rows
        + base_rows[:30]
        + hot_user_rows
        + similar_user_rows
        + disconnected_rows
        + cold_start_rows
    )


def _clicks(rng: Random) -> list[tuple]:
    clicks = []
    for batch_index, batch_no in enumerate([-1, 2, 9, 10]):
        for _ in range(300):
            movie_id = (
                HOT_MOVIE
                if rng.random() < 1 / 3
                else rng.choice([None, *MOVIES[: 12 + 9 * batch_index]])
            )
            seconds = 5 * rng.randint(-8, 3 * batch_index) + rng.choice(
                [0, 0, 0.000001, 2.5, -0.000001]
            )
            event_time = timestamp_at(seconds, days=rng.choice([0, 1, 2, 3, 3, 3]))
            clicks.append(
                (
                    len(clicks) - 50,
                    movie_id,
                    rng.choice([None, *[event_time] * 15]),
                    batch_no,
                )
            )
        clicks += [(*click[:3], batch_no) for click in rng.sample(clicks, 25)]
    null_movie_clicks = [(5_000, None, timestamp_at(days=30), 5)]
    burst_clicks = [
        (6_000 + index, 3, timestamp_at(10 * index, hours=-0.01, days=2), 2)
        for index in range(40)
    ]
    return clicks + null_movie_clicks + burst_clicks
