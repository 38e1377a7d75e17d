"""Synthetic league data: shots depend on team strength, goals depend on shots, and each team has one of four styles."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import match

NUM_TEAMS = 56
START_DATE = date(2020, 7, 1)

# Data quality issues injected into a few matches: nulls, out-of-range counts and unknown result codes.
EDGE_CASE_VALUES = [
    {"home_elo": None},
    {"home_form3": None, "away_form5": None},
    {"home_form5": 2**31 - 1, "away_form5": -(2**31)},
    {"ft_home_goals": None},
    {"ft_result": "X"},
    {"home_shots": -1},
    {"away_shots": None, "away_fouls": None},
    {"home_shots": 0},
]


def get_team_style(team_name: str) -> int:
    return int(team_name.removeprefix("Club ")) % 4


def generate_league_matches() -> list[dict]:
    """Generate two years of matches, including a few with the same home and away team."""
    rng = random.Random(3)
    ratings = [rng.randrange(1350, 1650) for _ in range(NUM_TEAMS)]

    def generate_team_stats(venue: str, team: int, opponent: int) -> dict:
        shots = max(
            round(rng.gauss(12 + (ratings[team] - ratings[opponent]) / 50, 2)), 0
        )
        shots += 4 * (team % 2)
        on_target = sum(rng.random() < 0.3 for _ in range(shots))
        return {
            f"ft_{venue}_goals": sum(rng.random() < 0.6 for _ in range(on_target)),
            f"{venue}_elo": Decimal(ratings[team]),
            f"{venue}_form3": rng.randrange(10),
            f"{venue}_form5": rng.randrange(16),
            f"{venue}_shots": shots,
            f"{venue}_target": on_target,
            f"{venue}_corners": rng.randrange(4) + 5 * (team % 2),
            f"{venue}_fouls": rng.randrange(6) + 9 * (team % 4 // 2),
            f"{venue}_yellow": 2,
        }

    matches = []
    for _ in range(6000):
        home = rng.randrange(NUM_TEAMS)
        away = rng.randrange(NUM_TEAMS)
        stats = generate_team_stats("home", home, away) | generate_team_stats(
            "away", away, home
        )
        goal_difference = stats["ft_home_goals"] - stats["ft_away_goals"]
        stats["ft_result"] = (
            "H" if goal_difference > 0 else "A" if goal_difference < 0 else "D"
        )
        stats |= rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.05 else {}
        match_date = START_DATE + timedelta(rng.randrange(730))
        matches.append(
            match(f"Club {home}", f"Club {away}", day=match_date.isoformat(), **stats)
        )
    return matches
