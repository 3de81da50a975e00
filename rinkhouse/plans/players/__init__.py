"""Analytics-ready player datasets. Facts are attributed to the team on the fact row, not the player's current team."""
