"""Analytics-ready datasets about teams, their games and their standings."""
