"""SQL expressions for match score metrics."""

# Null if either goal count is null.
MATCH_GOALS = "(CAST(ft_home_goals AS BIGINT) + ft_away_goals)"
HOME_MARGIN = "(CAST(ft_home_goals AS BIGINT) - ft_away_goals)"


def expected_score(rating_diff: str) -> str:
    """Return SQL for a team's Elo expected score, from 0 (certain loss) to 1 (certain win)."""
    return f"(1 / (1 + pow(10, -({rating_diff}) / 400)))"
