"""Small edge-case tables that satisfy only their key and required-column constraints.

The data includes nulls, extreme values, ties, orphaned foreign keys, duplicate rows and skew: one team, player,
game and endpoint each account for a third of the rows. All data is synthetic, including the malformed JSON.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from rinkhouse.schema import PLAYER_MEASURES, RECORD_MEASURES, TEAM_MEASURES

INT_MAX = 2**31 - 1
BOUNDARY_MEASURES = [0, 1, 2, 3, None, INT_MAX, INT_MAX + 1, -INT_MAX - 1, -INT_MAX - 2]
EXTREME_TIMESTAMPS = [
    datetime(1, 1, 5),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59),
    datetime(9999, 12, 20),
]

# The last few IDs in each list are omitted from the parent table to create orphaned references.
PLAYER_IDS = [1, 0, 2**63 - 1, -(2**63), *range(5, 34)]
GAME_IDS = [2**33, 2**63 - 1, -(2**63), *range(0, 122 * 50_000, 50_000)]

EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"closed"',
    "[1]",
    "{}",
    "{} x",
    "1,2",
    "{'standings':[1]}",
    '{"a":NaN}',
    '{"standings":[',
    '{"standings":[1,]}',
    '{"standings":null}',
    '{"standings":7}',
    '{"standings":false}',
    '{"standings":"gelé 🏒"}',
    '{"standings":{"a":1,"b":2}}',
    '{"Standings":[1]}',
    '\n {"standings" : [ ] }\t',
    '{"a.b":{"c":1},"a":{"b":{"c":[[],[[[[[[[[{"":null}]]]]]]]]]}}}',
]


class _DataGenerator(Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def team(self):
        return self.maybe(self.skewed([1, -2, 3, 4, 5, 6, 7, 2**40, 99]), 0.05)

    def player(self):
        return self.maybe(self.skewed(PLAYER_IDS), 0.05)

    def game(self, num_games=125):
        return self.maybe(self.skewed(GAME_IDS[:num_games]), 0.05)

    def measure(self, typical_max=4):
        return self.maybe(
            self.choice([INT_MAX, -INT_MAX - 1, -1])
            if self.random() < 0.02
            else self.randint(0, typical_max)
        )

    def day(self):
        if self.random() < 0.1:
            return self.choice(EXTREME_TIMESTAMPS).date()
        return self.maybe(
            date(2023, 12, 31)
            + timedelta(days=self.choice([0, 1, 59, 60, 61, 62, 200, 367, 424, 425]))
        )

    def moment(self):
        if self.random() < 0.1:
            return self.choice(EXTREME_TIMESTAMPS)
        # Daylight saving time starts on 9 March in the test session's time zone.
        start = self.choice(
            [
                datetime(2023, 12, 31, 23),
                datetime(2025, 3, 9, 1),
                datetime(2025, 3, 14, 23),
            ]
        )
        return start + timedelta(
            minutes=30 * self.randint(0, 5), microseconds=self.choice([0, 0, 0, 1])
        )

    def status(self):
        return self.choice(
            ["final"] * 8 + ["live"] * 3 + ["scheduled", "FINAL", "final ", None]
        )

    def endpoint(self):
        return self.skewed(
            [
                "/standings/now",
                "/Standings/Now",
                "/standings/now ",
                "/teams/é",
                "",
                "/a%20b",
            ]
        )

    def game_row(self):
        return {
            "season": self.maybe(self.choice([2023, 2024])),
            "game_date": self.day(),
            "home_team_id": self.team(),
            "away_team_id": self.team(),
            "home_score": self.measure(),
            "away_score": self.measure(),
            "status": self.status(),
            "venue": self.maybe(self.choice(["", 'The "Barn"\n'])),
        }

    def fact(self, measures, num_games=125):
        return {
            "game_id": self.game(num_games),
            "team_id": self.team(),
            **{name: self.measure() for name in measures},
        }

    def entry(self, fields):
        if self.random() < 0.05:
            return self.choice([None, 1, "x", []])
        edge_values = [
            None,
            "7",
            "-7",
            "",
            "7 ",
            7.0,
            7.5,
            -7,
            True,
            2**31,
            2**63,
            [],
            {},
        ]
        sampled = {
            name: value for name, value in fields.items() if self.random() > 0.06
        }
        return {
            name: self.choice(edge_values) if self.random() < 0.06 else value
            for name, value in sampled.items()
        }

    def body(self):
        if self.random() < 0.3:
            return self.choice(EDGE_CASE_BODIES)
        entry_factories = {
            "standings": lambda: {"team_id": self.team(), "season": 2024}
            | dict.fromkeys(RECORD_MEASURES, 3),
            "teams": lambda: {
                "team_id": self.team(),
                "name": self.choice("AB"),
                "city": "Å",
                "active": False,
            },
            "games": lambda: {
                "game_id": self.game(),
                "season": 2024,
                "game_date": self.choice(
                    ["2024-02-29"] * 9 + ["2023-02-29", "2024-2-9", "0000-01-01"]
                ),
                "home": self.entry({"team_id": self.team(), "score": self.measure()}),
                "away": self.entry({"team_id": self.team(), "score": self.measure()}),
                "status": self.status(),
                "venue": "",
            },
        }
        name = self.choice(list(entry_factories))
        return json.dumps(
            {
                name: [
                    self.entry(entry_factories[name]())
                    for _ in range(self.randint(0, 4))
                ]
            }
        )

    def feed(self, key_col, rows):
        records = [{key_col: row_id, **row} for row_id, row in enumerate(rows, -3)]
        records += self.choices(records, k=len(records) // 5) + records[:1] * (
            len(records) // 3
        )
        self.shuffle(records)
        return records


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _DataGenerator(seed)
    names = [
        "Ann Lée",
        "ann  lée ",
        "ANN LEE",
        "An Lée",
        "Ann Lé🏒",
        "Nan Lée",
        "",
        " ",
        "a",
        "b",
    ]
    birth_dates = [
        "2000-02-29",
        " 1999-01-05 ",
        "0001-01-01",
        "1582-10-10",
        "0000-01-01",
        "1900-02-29",
        "1999-1-5",
    ]
    return {
        "teams": [
            {
                "team_id": team_id,
                "conference": gen.maybe(gen.choice(["East", "east"]), 0.2),
                "division": gen.maybe(gen.choice(["A", ""]), 0.4),
                "active": gen.choice([True, False, None]),
            }
            for team_id in [1, -2, 3, 4, 5, 6, 7, 2**40, 50, 51, 52, 53]
        ],
        "players": [
            {
                "player_id": player_id,
                "full_name": gen.choice(names),
                "position": gen.maybe(gen.skewed(["C", "c", ""]), 0.2),
                "team_id": gen.team(),
                "birth_date": gen.maybe(
                    gen.skewed(["2000-02-29", "2024-03-01", "1990-01-01"])
                ),
                "active": gen.choice([True, False, None]),
            }
            for player_id in [*PLAYER_IDS[:-2], *range(40, 50)]
        ],
        "games": [{"game_id": game_id, **gen.game_row()} for game_id in GAME_IDS[:-5]],
        "player_game_stats": [
            gen.fact(PLAYER_MEASURES)
            | {"player_id": gen.player(), "time_on_ice_seconds": gen.measure(1500)}
            for _ in range(3000)
        ],
        "team_game_stats": [
            gen.fact(TEAM_MEASURES)
            | {"penalty_kill_success": gen.choice([True, False, None])}
            for _ in range(900)
        ],
        "standings_snapshot": [
            {
                "season": gen.maybe(gen.choice([2023, 2024])),
                "team_id": gen.team(),
                "snapshot_date": gen.day(),
            }
            | {name: gen.measure(2) for name in RECORD_MEASURES}
            for _ in range(200)
        ],
        "ingestion_runs": [
            {
                "endpoint": gen.endpoint(),
                "started_at": gen.maybe(gen.moment()),
                "finished_at": gen.maybe(gen.moment()),
                "status": gen.choice(
                    ["success", "success", "running", "failed", "SUCCESS", None]
                ),
                "records_fetched": gen.measure(),
                "error_message": gen.choice(
                    [None, None, "", "two\nlines 🏒 ", "long " * 9000]
                ),
            }
            for _ in range(90)
        ],
        "raw_api_payloads": [
            {
                "run_id": gen.maybe(gen.skewed(range(1, 100))),
                "endpoint": gen.endpoint(),
                "fetched_at": gen.maybe(gen.moment()),
                "payload": gen.skewed(["{}", gen.body() or "", gen.body() or ""]),
            }
            for _ in range(400)
        ],
        "api_responses": gen.feed(
            "request_id",
            (
                {
                    "requested_at": gen.moment()
                    + timedelta(days=gen.choice([0, 0, 1, 2, 3])),
                    "endpoint": gen.endpoint(),
                    "http_status": gen.choice(
                        [200] * 6 + [None, 304, 399, 400, 499, 500, 599, 600]
                    ),
                    "body": gen.body(),
                }
                for _ in range(200)
            ),
        ),
        "player_updates": gen.feed(
            "update_id",
            (
                {
                    "updated_at": gen.moment(),
                    "player_id": gen.player(),
                    "full_name": gen.maybe(gen.choice(names)),
                    "position": gen.choice(["C", "C", None]),
                    "team_id": gen.team(),
                    "birth_date": gen.choice(
                        [*birth_dates, *birth_dates[:2] * 4, None, "", "2000-01-01\n"]
                    ),
                    "active": gen.choice(
                        [
                            "TRUE",
                            " on ",
                            "0",
                            "n",
                            "Off",
                            "t",
                            None,
                            "",
                            "maybe",
                            "\tyes",
                        ]
                    ),
                }
                for _ in range(200)
            ),
        ),
        "game_updates": gen.feed(
            "update_id",
            (
                {"updated_at": gen.moment(), "game_id": gen.game(gen.choice([15, 125]))}
                | gen.game_row()
                | gen.choice([{}, {"status": "live"}, {"status": "live"}])
                for _ in range(600)
            ),
        ),
        "boxscore_lines": gen.feed(
            "line_id",
            (
                gen.fact(
                    [*PLAYER_MEASURES, "hits", "power_play_goals"],
                    gen.choice([15, 125]),
                )
                | {"recorded_at": gen.moment(), "player_id": gen.player()}
                | {"penalty_killed": gen.choice([True, False, None, None])}
                for _ in range(600)
            ),
        ),
        "quarantined_player_facts": [
            gen.fact(PLAYER_MEASURES)
            | {"player_id": gen.player(), "shots": gen.choice(BOUNDARY_MEASURES)}
            for _ in range(300)
        ],
        "quarantined_team_facts": [
            gen.fact(TEAM_MEASURES)
            | {
                "hits": gen.choice(BOUNDARY_MEASURES),
                "penalty_kill_success": gen.maybe(True),
            }
            for _ in range(200)
        ],
    }
